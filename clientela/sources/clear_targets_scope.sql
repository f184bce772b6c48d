-- Targets table after clearing the welcome scope of every configured account.
SELECT * FROM campaign_targets t
WHERE NOT (t.campaignType = 'welcome' AND EXISTS (SELECT 1 FROM tenant_settings s WHERE s.account_id = t.account_id))
