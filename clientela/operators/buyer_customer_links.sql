-- Customers whose tax id differs by at most one slip from that of a buyer whom nobody matches exactly.
WITH buyers AS (
    SELECT cnpj, cpfCliente, COUNT(*) AS n_sales, regexp_replace(cpfCliente, '[^0-9]', '', 'g') AS given
    FROM vendas v
    WHERE status = 'SUCESSO' AND cpfCliente IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM clientes c WHERE c.cnpj = v.cnpj AND c.cpf = v.cpfCliente)
    GROUP BY cnpj, cpfCliente
),
numbers AS (SELECT DISTINCT cnpj, id, regexp_replace(cpf, '[^0-9]', '', 'g') AS stored FROM clientes WHERE cpf IS NOT NULL),
links AS (
    SELECT b.cnpj, b.cpfCliente, n.id, MIN(damerau_levenshtein(b.given, n.stored)) AS distance, ANY_VALUE(b.n_sales) AS n_sales
    FROM buyers b JOIN numbers n ON n.cnpj = b.cnpj AND damerau_levenshtein(b.given, n.stored) <= 1
    WHERE length(b.given) >= 10 AND length(n.stored) >= 10
      AND replace(b.given, b.given[1], '') <> '' AND replace(n.stored, n.stored[1], '') <> ''
    GROUP BY ALL
),
closest AS (SELECT * FROM links QUALIFY distance = MIN(distance) OVER (PARTITION BY cnpj, cpfCliente))
SELECT cnpj, cpfCliente, id, CAST(distance AS INTEGER) AS distance,
       COUNT(*) OVER (PARTITION BY cnpj, cpfCliente) AS n_customers, n_sales
FROM closest
