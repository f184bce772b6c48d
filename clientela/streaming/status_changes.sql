-- Updates whose status changed (NULL-safe).
WITH feed AS (
    SELECT event_id, event_time, op,
           regexp_extract(path, '^users/([^/]+)/campaigns/([^/]+)/messages/([^/]+)$', 1) AS cnpj,
           regexp_extract(path, '^users/([^/]+)/campaigns/([^/]+)/messages/([^/]+)$', 2) AS campaignType,
           regexp_extract(path, '^users/([^/]+)/campaigns/([^/]+)/messages/([^/]+)$', 3) AS messageId,
           before, after, path
    FROM message_changes
    WHERE op IN ('create', 'update') AND regexp_matches(path, '^users/([^/]+)/campaigns/([^/]+)/messages/([^/]+)$')
)
SELECT event_id, cnpj, campaignType, messageId, before.status AS previous_status, after.status AS status,
       after.sentAt AS sent_at
FROM feed WHERE op = 'update' AND before.status IS DISTINCT FROM after.status
