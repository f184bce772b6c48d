-- Successful sales on or after local 2025-08-16 (D minus 30 days), future-dated included.
SELECT * FROM vendas WHERE status = 'SUCESSO' AND CAST((data AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) >= DATE '2025-08-16'
