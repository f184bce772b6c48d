-- Current state per message: its newest event (delete over update over create on ties).
WITH e AS (
    SELECT regexp_extract(path, '^users/([^/]+)/campaigns/([^/]+)/messages/([^/]+)$', 1) AS cnpj,
           regexp_extract(path, '^users/([^/]+)/campaigns/([^/]+)/messages/([^/]+)$', 2) AS campaignType,
           regexp_extract(path, '^users/([^/]+)/campaigns/([^/]+)/messages/([^/]+)$', 3) AS messageId,
           event_id, event_time, op, after,
           CASE op WHEN 'create' THEN 0 WHEN 'update' THEN 1 WHEN 'delete' THEN 2 END AS op_rank
    FROM message_changes WHERE regexp_matches(path, '^users/([^/]+)/campaigns/([^/]+)/messages/([^/]+)$')
),
counts AS (SELECT cnpj, campaignType, messageId, COUNT(DISTINCT event_id) AS n_events FROM e GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cnpj, campaignType, messageId
                                 ORDER BY event_time DESC, op_rank DESC, event_id DESC) AS rn
    FROM e
)
SELECT r.cnpj, r.campaignType, r.messageId, r.after.userId AS userId, r.after.sentAt AS sentAt,
       r.after.status AS status, r.event_time AS last_event_time, k.n_events
FROM ranked r JOIN counts k USING (cnpj, campaignType, messageId)
WHERE r.rn = 1 AND r.op <> 'delete'
