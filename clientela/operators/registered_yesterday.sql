-- Customer rows whose registration minus three hours falls on 2025-09-14.
SELECT * FROM clientes
WHERE dataCadastro IS NOT NULL AND CAST(dataCadastro - INTERVAL 3 HOUR AS DATE) = DATE '2025-09-14'
