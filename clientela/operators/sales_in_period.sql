-- Successful sales with 2024-12-01 <= local date <= 2025-09-15 (default as_of).
SELECT * FROM vendas
WHERE status = 'SUCESSO' AND CAST((data AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2025-09-15'
