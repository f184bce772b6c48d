-- Customer rows per tenant and phone quality class.
SELECT cnpj, phone_class, COUNT(*) AS n_rows FROM (
    SELECT cnpj,
           CASE WHEN telefone IS NULL THEN 'null'
                WHEN length(regexp_replace(telefone, '[^0-9]', '', 'g')) < 10 THEN 'short'
                WHEN length(regexp_replace(telefone, '[^0-9]', '', 'g')) = 10 THEN 'ten'
                WHEN length(regexp_replace(telefone, '[^0-9]', '', 'g')) = 11 THEN 'eleven'
                WHEN length(regexp_replace(telefone, '[^0-9]', '', 'g')) = 12 THEN 'twelve'
                WHEN length(regexp_replace(telefone, '[^0-9]', '', 'g')) = 13 THEN 'thirteen'
                ELSE 'long' END AS phone_class
    FROM clientes
) GROUP BY cnpj, phone_class
