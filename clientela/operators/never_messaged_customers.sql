-- Customer rows with no welcome message at all.
SELECT c.* FROM clientes c
LEFT JOIN (SELECT DISTINCT cnpj, user_id FROM message_history WHERE campaign_type = 'welcome') m
  ON m.cnpj = c.cnpj AND m.user_id = CAST(c.id AS VARCHAR)
WHERE m.user_id IS NULL
