-- Sales that count as purchases: status exactly 'SUCESSO'.
SELECT * FROM vendas WHERE status = 'SUCESSO'
