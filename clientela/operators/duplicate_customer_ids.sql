-- Ids stored more than once per tenant, with how much the copies disagree.
SELECT c.cnpj, c.id, COUNT(*) AS n_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM clientes x WHERE x.cnpj = c.cnpj AND x.id = c.id)) AS n_distinct_rows,
       COUNT(DISTINCT telefone) AS n_phones, COUNT(DISTINCT nome) AS n_names
FROM clientes c GROUP BY c.cnpj, c.id HAVING COUNT(*) >= 2
