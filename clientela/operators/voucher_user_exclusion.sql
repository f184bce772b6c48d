-- Customer rows left after removing recent voucher users of the same tenant.
SELECT c.* FROM clientes c
LEFT JOIN (SELECT DISTINCT cnpj, cpfCliente FROM vendas
           WHERE status = 'SUCESSO' AND tipoPagamento = 'VOUCHER' AND CAST((data AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) >= DATE '2025-08-16') v
  ON v.cnpj = c.cnpj AND v.cpfCliente = c.cpf
WHERE v.cpfCliente IS NULL
