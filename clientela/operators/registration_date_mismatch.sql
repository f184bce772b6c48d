-- Rows whose fixed-offset registration date differs from the named-zone date.
SELECT * FROM (
    SELECT cnpj, CAST(id AS VARCHAR) AS customerId, dataCadastro,
           CAST(dataCadastro - INTERVAL 3 HOUR AS DATE) AS fixed_date, CAST((dataCadastro AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) AS zone_date
    FROM clientes WHERE dataCadastro IS NOT NULL
) WHERE fixed_date <> zone_date
