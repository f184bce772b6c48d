-- What a store loaded with all tenants holds.
SELECT cnpj, 'clientes' AS table_name, COUNT(*) AS n_rows, MIN(dataCadastro) AS first_at, MAX(dataCadastro) AS last_at FROM clientes GROUP BY cnpj
UNION ALL
SELECT cnpj, 'vendas', COUNT(*), MIN(data), MAX(data) FROM vendas GROUP BY cnpj
UNION ALL
SELECT cnpj, 'message_history', COUNT(*), MIN(sent_at), MAX(sent_at) FROM message_history GROUP BY cnpj
