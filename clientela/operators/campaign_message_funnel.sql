-- Messages per tenant, campaign and local day of first send, with delivered and failed counts.
WITH m AS (
    SELECT cnpj, metadata.messageId AS message_id, MIN(sent_at) AS first_sent, MIN(campaign_type) AS campaign_type,
           MAX(CASE WHEN status = 'delivered' THEN 1 ELSE 0 END) AS d,
           MAX(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS f
    FROM message_history GROUP BY cnpj, metadata.messageId
)
SELECT cnpj, campaign_type, CAST((first_sent AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) AS day, COUNT(*) AS messages,
       CAST(SUM(d) AS BIGINT) AS delivered, CAST(SUM(f) AS BIGINT) AS failed
FROM m WHERE first_sent IS NOT NULL
GROUP BY cnpj, campaign_type, CAST((first_sent AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE)
