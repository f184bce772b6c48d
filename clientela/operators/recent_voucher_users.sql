-- Distinct buyers with a successful voucher sale on or after local 2025-08-16.
SELECT DISTINCT cnpj, cpfCliente FROM vendas
WHERE status = 'SUCESSO' AND tipoPagamento = 'VOUCHER' AND CAST((data AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) >= DATE '2025-08-16'
