-- Customer rows not sent a loyalty message on or after local 2025-08-16.
SELECT c.cnpj, CAST(c.id AS VARCHAR) AS customerId, m.last_message_sent
FROM clientes c
LEFT JOIN (SELECT cnpj, user_id, MAX(sent_at) AS last_message_sent FROM message_history
           WHERE campaign_type = 'loyalty' GROUP BY cnpj, user_id) m
  ON m.cnpj = c.cnpj AND m.user_id = CAST(c.id AS VARCHAR)
WHERE m.last_message_sent IS NULL OR CAST((m.last_message_sent AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) < DATE '2025-08-16'
