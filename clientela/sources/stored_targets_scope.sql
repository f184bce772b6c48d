-- Stored loyalty targets of the first account by id.
SELECT * FROM campaign_targets
WHERE campaignType = 'loyalty' AND account_id = (SELECT MIN(account_id) FROM tenant_settings)
