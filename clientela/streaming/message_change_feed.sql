-- Creates and updates of message documents with the keys from the path.
WITH feed AS (
    SELECT event_id, event_time, op,
           regexp_extract(path, '^users/([^/]+)/campaigns/([^/]+)/messages/([^/]+)$', 1) AS cnpj,
           regexp_extract(path, '^users/([^/]+)/campaigns/([^/]+)/messages/([^/]+)$', 2) AS campaignType,
           regexp_extract(path, '^users/([^/]+)/campaigns/([^/]+)/messages/([^/]+)$', 3) AS messageId,
           before, after, path
    FROM message_changes
    WHERE op IN ('create', 'update') AND regexp_matches(path, '^users/([^/]+)/campaigns/([^/]+)/messages/([^/]+)$')
)
SELECT event_id, event_time, op, cnpj, campaignType, messageId, before, after FROM feed
