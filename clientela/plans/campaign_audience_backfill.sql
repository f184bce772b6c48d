-- The four audiences recomputed for each day from 2025-09-02 to 2025-09-15 (runs at 09:30 UTC,
-- so each run's local date is the run date), by brute force over every (customer, day) pair.
WITH days AS (
    SELECT CAST(d AS DATE) AS run_date
    FROM generate_series(TIMESTAMP '2025-09-02', TIMESTAMP '2025-09-15', INTERVAL 1 DAY) t(d)
),
c AS (SELECT *, regexp_replace(telefone, '[^0-9]', '', 'g') AS digits FROM clientes
      WHERE telefone IS NOT NULL AND length(regexp_replace(telefone, '[^0-9]', '', 'g')) >= 10),
m AS (SELECT cnpj, user_id, campaign_type, CAST((sent_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) AS day FROM message_history),
s AS (SELECT cnpj, cpfCliente, tipoPagamento, CAST((data AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) AS day FROM vendas WHERE status = 'SUCESSO'),
birthday AS (
    SELECT d.run_date, 'birthday' AS campaignType, c.cnpj, CAST(c.id AS VARCHAR) AS customerId, CASE WHEN length(c.digits) = 11 THEN '55' || c.digits WHEN length(c.digits) = 10 THEN '559' || c.digits ELSE c.digits END AS phone
    FROM c JOIN days d ON month(c.dataNascimento) = month(d.run_date) AND day(c.dataNascimento) = day(d.run_date)
    WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.cnpj = c.cnpj AND m.user_id = CAST(c.id AS VARCHAR)
                      AND m.campaign_type = 'birthday' AND m.day >= d.run_date)
),
welcome AS (
    SELECT d.run_date, 'welcome' AS campaignType, c.cnpj, CAST(c.id AS VARCHAR) AS customerId, CASE WHEN length(c.digits) = 11 THEN '55' || c.digits WHEN length(c.digits) = 10 THEN '559' || c.digits ELSE c.digits END AS phone
    FROM c JOIN days d ON CAST(c.dataCadastro - INTERVAL 3 HOUR AS DATE) = d.run_date - 1
    WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.cnpj = c.cnpj AND m.user_id = CAST(c.id AS VARCHAR)
                      AND m.campaign_type = 'welcome')
),
reactivation AS (
    SELECT d.run_date, 'reactivation' AS campaignType, c.cnpj, CAST(c.id AS VARCHAR) AS customerId, CASE WHEN length(c.digits) = 11 THEN '55' || c.digits WHEN length(c.digits) = 10 THEN '559' || c.digits ELSE c.digits END AS phone
    FROM c CROSS JOIN days d
    JOIN (SELECT cnpj, cpfCliente, MAX(day) AS last_day FROM s GROUP BY cnpj, cpfCliente) r
      ON r.cnpj = c.cnpj AND r.cpfCliente = c.cpf
    WHERE d.run_date - r.last_day >= 90
      AND NOT EXISTS (SELECT 1 FROM m WHERE m.cnpj = c.cnpj AND m.user_id = CAST(c.id AS VARCHAR)
                      AND m.campaign_type = 'reactivation' AND m.day >= d.run_date - 30)
      AND NOT EXISTS (SELECT 1 FROM s v WHERE v.cnpj = c.cnpj AND v.cpfCliente = c.cpf
                      AND v.tipoPagamento = 'VOUCHER' AND v.day >= d.run_date - 30)
),
loyalty AS (
    SELECT d.run_date, 'loyalty' AS campaignType, c.cnpj, CAST(c.id AS VARCHAR) AS customerId, CASE WHEN length(c.digits) = 11 THEN '55' || c.digits WHEN length(c.digits) = 10 THEN '559' || c.digits ELSE c.digits END AS phone
    FROM c CROSS JOIN days d
    WHERE (SELECT COUNT(*) FROM s WHERE s.cnpj = c.cnpj AND s.cpfCliente = c.cpf
           AND s.day BETWEEN DATE '2024-12-01' AND d.run_date) >= 5
      AND NOT EXISTS (SELECT 1 FROM m WHERE m.cnpj = c.cnpj AND m.user_id = CAST(c.id AS VARCHAR)
                      AND m.campaign_type = 'loyalty' AND m.day >= d.run_date - 30)
      AND NOT EXISTS (SELECT 1 FROM s v WHERE v.cnpj = c.cnpj AND v.cpfCliente = c.cpf
                      AND v.tipoPagamento = 'VOUCHER' AND v.day >= d.run_date - 30)
)
SELECT * FROM birthday UNION ALL SELECT * FROM welcome
UNION ALL SELECT * FROM reactivation UNION ALL SELECT * FROM loyalty
