-- Customer rows surviving each selection stage per tenant and campaign on 2025-09-15.
WITH c AS (SELECT *, regexp_replace(telefone, '[^0-9]', '', 'g') AS digits,
                 (telefone IS NOT NULL AND length(regexp_replace(telefone, '[^0-9]', '', 'g')) >= 10) AS phone_ok
          FROM clientes),
mb AS (SELECT cnpj, user_id, MAX(sent_at) AS last_sent FROM message_history WHERE campaign_type = 'birthday' GROUP BY cnpj, user_id),
mw AS (SELECT DISTINCT cnpj, user_id FROM message_history WHERE campaign_type = 'welcome'),
mr AS (SELECT cnpj, user_id, MAX(sent_at) AS last_sent FROM message_history WHERE campaign_type = 'reactivation' GROUP BY cnpj, user_id),
ml AS (SELECT cnpj, user_id, MAX(sent_at) AS last_sent FROM message_history WHERE campaign_type = 'loyalty' GROUP BY cnpj, user_id),
r AS (SELECT cnpj, cpfCliente, CAST(DATE '2025-09-15' - CAST((MAX(data) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) AS BIGINT) AS days
      FROM vendas WHERE status = 'SUCESSO' GROUP BY cnpj, cpfCliente),
cp AS (SELECT cnpj, cpfCliente, COUNT(*) AS n FROM vendas
       WHERE status = 'SUCESSO' AND CAST((data AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2025-09-15'
       GROUP BY cnpj, cpfCliente),
rv AS (SELECT DISTINCT cnpj, cpfCliente FROM vendas
       WHERE status = 'SUCESSO' AND tipoPagamento = 'VOUCHER' AND CAST((data AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) >= DATE '2025-08-16'),
stages AS (
    SELECT c.cnpj, CAST(c.id AS VARCHAR) AS customerId,
           COALESCE(month(c.dataNascimento) = 9 AND day(c.dataNascimento) = 15, false) AS b1,
           c.phone_ok AS ph,
           (mb.last_sent IS NULL OR CAST((mb.last_sent AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) < DATE '2025-09-15') AS b3,
           COALESCE(CAST(c.dataCadastro - INTERVAL 3 HOUR AS DATE) = DATE '2025-09-14', false) AS w1,
           mw.user_id IS NULL AS w3,
           COALESCE(r.days >= 90, false) AS r1,
           (mr.last_sent IS NULL OR CAST((mr.last_sent AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) < DATE '2025-08-16') AS r3,
           COALESCE(cp.n >= 5, false) AS l1,
           (ml.last_sent IS NULL OR CAST((ml.last_sent AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) < DATE '2025-08-16') AS l3,
           rv.cpfCliente IS NULL AS v4
    FROM c
    LEFT JOIN mb ON mb.cnpj = c.cnpj AND mb.user_id = CAST(c.id AS VARCHAR)
    LEFT JOIN mw ON mw.cnpj = c.cnpj AND mw.user_id = CAST(c.id AS VARCHAR)
    LEFT JOIN mr ON mr.cnpj = c.cnpj AND mr.user_id = CAST(c.id AS VARCHAR)
    LEFT JOIN ml ON ml.cnpj = c.cnpj AND ml.user_id = CAST(c.id AS VARCHAR)
    LEFT JOIN r ON r.cnpj = c.cnpj AND r.cpfCliente = c.cpf
    LEFT JOIN cp ON cp.cnpj = c.cnpj AND cp.cpfCliente = c.cpf
    LEFT JOIN rv ON rv.cnpj = c.cnpj AND rv.cpfCliente = c.cpf
),
flags AS (
    SELECT cnpj, customerId,
           b1 AND ph AND b3 AS in_birthday,
           w1 AND ph AND w3 AS in_welcome,
           r1 AND ph AND r3 AND v4 AS in_reactivation,
           l1 AND ph AND l3 AND v4 AS in_loyalty
    FROM stages
)
SELECT * FROM (
SELECT cnpj, 'birthday' AS campaignType, CAST(SUM(CASE WHEN b1 THEN 1 ELSE 0 END) AS BIGINT) AS matched, CAST(SUM(CASE WHEN b1 AND ph THEN 1 ELSE 0 END) AS BIGINT) AS contactable, CAST(SUM(CASE WHEN b1 AND ph AND b3 THEN 1 ELSE 0 END) AS BIGINT) AS unsuppressed, CAST(SUM(CASE WHEN b1 AND ph AND b3 AND true THEN 1 ELSE 0 END) AS BIGINT) AS final FROM stages GROUP BY cnpj
UNION ALL
SELECT cnpj, 'welcome' AS campaignType, CAST(SUM(CASE WHEN w1 THEN 1 ELSE 0 END) AS BIGINT) AS matched, CAST(SUM(CASE WHEN w1 AND ph THEN 1 ELSE 0 END) AS BIGINT) AS contactable, CAST(SUM(CASE WHEN w1 AND ph AND w3 THEN 1 ELSE 0 END) AS BIGINT) AS unsuppressed, CAST(SUM(CASE WHEN w1 AND ph AND w3 AND true THEN 1 ELSE 0 END) AS BIGINT) AS final FROM stages GROUP BY cnpj
UNION ALL
SELECT cnpj, 'reactivation' AS campaignType, CAST(SUM(CASE WHEN r1 THEN 1 ELSE 0 END) AS BIGINT) AS matched, CAST(SUM(CASE WHEN r1 AND ph THEN 1 ELSE 0 END) AS BIGINT) AS contactable, CAST(SUM(CASE WHEN r1 AND ph AND r3 THEN 1 ELSE 0 END) AS BIGINT) AS unsuppressed, CAST(SUM(CASE WHEN r1 AND ph AND r3 AND v4 THEN 1 ELSE 0 END) AS BIGINT) AS final FROM stages GROUP BY cnpj
UNION ALL
SELECT cnpj, 'loyalty' AS campaignType, CAST(SUM(CASE WHEN l1 THEN 1 ELSE 0 END) AS BIGINT) AS matched, CAST(SUM(CASE WHEN l1 AND ph THEN 1 ELSE 0 END) AS BIGINT) AS contactable, CAST(SUM(CASE WHEN l1 AND ph AND l3 THEN 1 ELSE 0 END) AS BIGINT) AS unsuppressed, CAST(SUM(CASE WHEN l1 AND ph AND l3 AND v4 THEN 1 ELSE 0 END) AS BIGINT) AS final FROM stages GROUP BY cnpj
) WHERE matched > 0
