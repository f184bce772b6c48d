-- One row per buyer with a successful sale; America/Sao_Paulo dates decide what counts for loyalty.
WITH s AS (
    SELECT *, CAST((data AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) >= DATE '2024-12-01' AS loyal
    FROM vendas WHERE status = 'SUCESSO' AND cpfCliente IS NOT NULL
)
SELECT cnpj, cpfCliente,
       COUNT(*) AS purchases,
       SUM(valor) AS total_spent,
       MIN(data) AS first_purchase,
       MAX(data) AS last_purchase,
       MAX(data) FILTER (WHERE tipoPagamento = 'VOUCHER') AS last_voucher,
       COUNT(*) FILTER (WHERE loyal) AS loyalty_purchases,
       SUM(valor) FILTER (WHERE loyal) AS loyalty_spent
FROM s GROUP BY cnpj, cpfCliente
