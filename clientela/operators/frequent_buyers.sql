-- Buyers with five or more successful purchases from 2024-12-01 to 2025-09-15.
SELECT cnpj, cpfCliente, COUNT(*) AS purchase_count, CAST(SUM(valor) AS DECIMAL(28, 2)) AS total_spent,
       MAX(data) AS last_purchase
FROM vendas
WHERE status = 'SUCESSO' AND CAST((data AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2025-09-15'
GROUP BY cnpj, cpfCliente
HAVING COUNT(*) >= 5
