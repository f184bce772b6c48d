-- Successful sales whose buyer matches no customer cpf of the tenant.
SELECT s.cnpj, COUNT(*) AS n_sales, CAST(SUM(s.valor) AS DECIMAL(28, 2)) AS total_valor,
       COUNT(DISTINCT s.cpfCliente) AS n_buyers
FROM vendas s
WHERE s.status = 'SUCESSO'
  AND NOT EXISTS (SELECT 1 FROM clientes c WHERE c.cnpj = s.cnpj AND c.cpf = s.cpfCliente)
GROUP BY s.cnpj
