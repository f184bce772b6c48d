-- Every customer phone as a country-coded digit string (ten digits get 559 in front).
SELECT cnpj, CAST(id AS VARCHAR) AS customerId, telefone,
       CASE WHEN telefone IS NULL OR length(d) < 10 THEN NULL
            WHEN length(d) = 11 THEN '55' || d
            WHEN length(d) = 10 THEN '559' || d
            ELSE d END AS phone
FROM (SELECT *, regexp_replace(telefone, '[^0-9]', '', 'g') AS d FROM clientes)
