-- Log rows whose recipient matches no customer id of the tenant.
SELECT h.cnpj, h.campaign_type, COUNT(*) AS orphan_rows, COUNT(DISTINCT h.metadata.messageId) AS orphan_messages
FROM message_history h
WHERE NOT EXISTS (SELECT 1 FROM clientes c WHERE c.cnpj = h.cnpj AND CAST(c.id AS VARCHAR) = h.user_id)
GROUP BY h.cnpj, h.campaign_type
