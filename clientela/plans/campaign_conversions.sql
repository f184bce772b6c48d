-- Sales within 30 local days after a message, each credited to the latest message before it.
WITH messages AS (
    SELECT cnpj, metadata.messageId AS id, MIN(sent_at) AS sent, MIN(campaign_type) AS campaign_type, MIN(user_id) AS user_id
    FROM message_history WHERE metadata.messageId IS NOT NULL GROUP BY ALL HAVING MIN(sent_at) IS NOT NULL
), dated AS (
    SELECT *, CAST(sent AT TIME ZONE 'UTC' AT TIME ZONE 'America/Sao_Paulo' AS DATE) AS day FROM messages
), reached AS (
    SELECT DISTINCT m.cnpj, m.id, m.sent, m.day, c.cpf
    FROM dated m JOIN clientes c ON c.cnpj = m.cnpj AND CAST(c.id AS VARCHAR) = m.user_id AND c.cpf IS NOT NULL
), sales AS (
    SELECT ROW_NUMBER() OVER () AS sale, cnpj, cpfCliente AS cpf, data, valor,
           CAST(data AT TIME ZONE 'UTC' AT TIME ZONE 'America/Sao_Paulo' AS DATE) AS day
    FROM vendas WHERE status = 'SUCESSO'
), credits AS (
    SELECT s.cnpj, r.id, s.valor FROM sales s JOIN reached r
    ON r.cnpj = s.cnpj AND r.cpf = s.cpf AND r.sent < s.data AND s.day <= r.day + 30
    QUALIFY ROW_NUMBER() OVER (PARTITION BY s.sale ORDER BY r.sent DESC, r.id) = 1
), per_message AS (
    SELECT cnpj, id, COUNT(*) AS n, SUM(valor) AS total FROM credits GROUP BY ALL
)
SELECT d.cnpj, d.campaign_type, CAST(DATE_TRUNC('month', d.day) AS DATE) AS month, COUNT(*) AS messages, COUNT(p.n) AS converted,
       CAST(COALESCE(SUM(p.n), 0) AS BIGINT) AS n_sales, CAST(COALESCE(SUM(p.total), 0) AS DECIMAL(28, 2)) AS revenue
FROM dated d LEFT JOIN per_message p ON p.cnpj = d.cnpj AND p.id = d.id
GROUP BY ALL
