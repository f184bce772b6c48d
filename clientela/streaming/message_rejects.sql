-- Change events that cannot be recorded, with the reason.
WITH feed AS (
    SELECT event_id, event_time, op,
           regexp_extract(path, '^users/([^/]+)/campaigns/([^/]+)/messages/([^/]+)$', 1) AS cnpj,
           regexp_extract(path, '^users/([^/]+)/campaigns/([^/]+)/messages/([^/]+)$', 2) AS campaignType,
           regexp_extract(path, '^users/([^/]+)/campaigns/([^/]+)/messages/([^/]+)$', 3) AS messageId,
           before, after, path
    FROM message_changes
    WHERE op IN ('create', 'update') AND regexp_matches(path, '^users/([^/]+)/campaigns/([^/]+)/messages/([^/]+)$')
)
SELECT event_id, op, path, reason, before, after FROM (
    SELECT *,
           CASE WHEN op = 'create' THEN
                    CASE WHEN after.userId IS NULL OR after.userId = '' THEN 'missing_user'
                         WHEN after.sentAt IS NULL THEN 'missing_sent_at'
                         WHEN after.status IS NULL OR after.status = '' THEN 'missing_status' END
                WHEN before.status IS DISTINCT FROM after.status AND after.sentAt IS NULL THEN 'missing_sent_at'
           END AS reason
    FROM feed
) WHERE reason IS NOT NULL
