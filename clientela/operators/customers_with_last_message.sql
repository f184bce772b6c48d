-- Every customer row with its latest birthday message time.
SELECT c.cnpj, CAST(c.id AS VARCHAR) AS customerId, m.last_message_sent
FROM clientes c
LEFT JOIN (SELECT cnpj, user_id, MAX(sent_at) AS last_message_sent FROM message_history
           WHERE campaign_type = 'birthday' GROUP BY cnpj, user_id) m
  ON m.cnpj = c.cnpj AND m.user_id = CAST(c.id AS VARCHAR)
