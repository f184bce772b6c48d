-- Stored targets per account, campaign and sender status.
SELECT account_id, campaignType, status, COUNT(*) AS n_targets, CAST(SUM(attempts) AS BIGINT) AS attempts,
       MIN(createdAt) AS oldest_created, MAX(createdAt) AS newest_created
FROM campaign_targets
GROUP BY account_id, campaignType, status
