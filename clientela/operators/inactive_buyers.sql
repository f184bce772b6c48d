-- Buyers whose last successful purchase is 90 or more local days before 2025-09-15.
SELECT * FROM (
    SELECT cnpj, cpfCliente, MAX(data) AS last_purchase,
           CAST(DATE '2025-09-15' - CAST((MAX(data) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) AS BIGINT) AS days_since_last_purchase
    FROM vendas WHERE status = 'SUCESSO'
    GROUP BY cnpj, cpfCliente
) WHERE days_since_last_purchase >= 90
