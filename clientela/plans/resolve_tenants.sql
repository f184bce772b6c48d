-- Every configured account resolved to its tenant, with the outcome.
SELECT r.account_id, s.cnpj,
       CASE WHEN r.account_id IS NULL OR r.account_id = '' THEN 'missing_account'
            WHEN s.account_id IS NULL THEN 'no_settings'
            WHEN s.cnpj IS NULL OR s.cnpj = '' THEN 'no_cnpj'
            ELSE 'ok' END AS outcome
FROM (SELECT DISTINCT account_id FROM tenant_settings) r
LEFT JOIN tenant_settings s ON s.account_id = r.account_id
