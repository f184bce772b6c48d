-- Lapsed buyers with a reactivation message against those away as long without one, buyer by buyer.
WITH purchase_days AS (
    SELECT DISTINCT cnpj, cpfCliente AS cpf, CAST(data AT TIME ZONE 'UTC' AT TIME ZONE 'America/Sao_Paulo' AS DATE) AS day
    FROM vendas
    WHERE status = 'SUCESSO' AND cpfCliente IS NOT NULL
      AND CAST(data AT TIME ZONE 'UTC' AT TIME ZONE 'America/Sao_Paulo' AS DATE) <= DATE '2025-09-15'
), messaged AS (
    SELECT DISTINCT h.cnpj, c.cpf, CAST(h.sent_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/Sao_Paulo' AS DATE) AS m
    FROM message_history h JOIN clientes c ON c.cnpj = h.cnpj AND CAST(c.id AS VARCHAR) = h.user_id
    WHERE h.campaign_type = 'reactivation' AND h.sent_at IS NOT NULL AND c.cpf IS NOT NULL
), dates AS (
    SELECT DISTINCT cnpj, m FROM messaged WHERE m + 30 <= DATE '2025-09-15'
), buyers AS (
    SELECT d.cnpj, d.m, p.cpf, d.m - MAX(p.day) FILTER (WHERE p.day < d.m) AS away,
           CAST(BOOL_OR(p.day BETWEEN d.m AND d.m + 30) AS INT) AS returned
    FROM dates d JOIN purchase_days p ON p.cnpj = d.cnpj GROUP BY d.cnpj, d.m, p.cpf
), controls AS (
    SELECT cnpj, m, away // 30 AS span, AVG(returned) AS share FROM buyers b
    WHERE away >= 90 AND NOT EXISTS (
        SELECT 1 FROM messaged g WHERE g.cnpj = b.cnpj AND g.cpf = b.cpf AND g.m BETWEEN b.m - 30 AND b.m
    )
    GROUP BY cnpj, m, away // 30
)
SELECT b.cnpj, COUNT(*) AS cases, AVG(b.returned) AS return_share, AVG(c.share) AS expected_share
FROM buyers b
JOIN messaged g ON g.cnpj = b.cnpj AND g.cpf = b.cpf AND g.m = b.m
JOIN controls c ON c.cnpj = b.cnpj AND c.m = b.m AND c.span = b.away // 30
WHERE b.away >= 90
GROUP BY b.cnpj
