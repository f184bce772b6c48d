-- Customer rows matched to their purchase recency through cpf within the tenant.
SELECT c.cnpj, CAST(c.id AS VARCHAR) AS customerId, c.cpf, r.last_purchase, r.days_since_last_purchase
FROM clientes c
JOIN (SELECT cnpj, cpfCliente, MAX(data) AS last_purchase,
             CAST(DATE '2025-09-15' - CAST((MAX(data) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) AS BIGINT) AS days_since_last_purchase
      FROM vendas WHERE status = 'SUCESSO' GROUP BY cnpj, cpfCliente) r
  ON r.cnpj = c.cnpj AND r.cpfCliente = c.cpf
