-- Customer rows whose phone has ten or more ASCII digits.
SELECT cnpj, CAST(id AS VARCHAR) AS customerId, telefone, d AS digits, CAST(length(d) AS INTEGER) AS n_digits
FROM (SELECT *, regexp_replace(telefone, '[^0-9]', '', 'g') AS d FROM clientes)
WHERE telefone IS NOT NULL AND length(d) >= 10
