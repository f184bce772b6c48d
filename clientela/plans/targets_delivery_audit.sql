-- Messages of each stored target since it was stored, and the state of the last one.
WITH events AS (
    SELECT *, string_split(path, '/') AS p FROM account_message_changes
    WHERE regexp_full_match(path, 'users/[^/]+/campaigns/[^/]+/messages/[^/]+') AND op IN ('create', 'update', 'delete')
), states AS (
    SELECT p[2] AS account_id, p[4] AS campaign, p[6] AS id, op, after FROM events
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY p[2], p[4], p[6]
        ORDER BY event_time DESC, CASE op WHEN 'delete' THEN 0 WHEN 'update' THEN 1 ELSE 2 END, event_id DESC
    ) = 1
)
SELECT t.account_id, t.campaignType, t.customerId, t.status AS target_status, COUNT(m.id) AS n_messages,
       MAX(m.after.sentAt) AS last_sent_at,
       (LIST(m.after.status ORDER BY m.after.sentAt DESC, m.id DESC) FILTER (WHERE m.id IS NOT NULL))[1] AS last_status
FROM campaign_targets t LEFT JOIN states m
ON m.op <> 'delete' AND m.account_id = t.account_id AND m.campaign = t.campaignType AND m.after.userId = t.customerId
   AND m.after.sentAt >= t.createdAt
GROUP BY t.account_id, t.campaignType, t.customerId, t.status
