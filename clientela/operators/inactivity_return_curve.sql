-- Absences between purchase days of a buyer, and those that ended, by least length in days.
WITH purchase_days AS (
    SELECT DISTINCT cnpj, cpfCliente, CAST(data AT TIME ZONE 'UTC' AT TIME ZONE 'America/Sao_Paulo' AS DATE) AS day
    FROM vendas
    WHERE status = 'SUCESSO' AND cpfCliente IS NOT NULL AND data IS NOT NULL
), absences AS (
    SELECT cnpj, day, LEAD(day) OVER (PARTITION BY cnpj, cpfCliente ORDER BY day) AS back
    FROM purchase_days WHERE day <= DATE '2025-09-15'
)
SELECT cnpj, t.days AS threshold_days, COUNT(*) AS absences, COUNT(back) AS returned, COUNT(back) / COUNT(*) AS return_share
FROM absences, (VALUES (30), (60), (90), (120), (180)) t(days)
WHERE COALESCE(back, DATE '2025-09-15') - day >= t.days
GROUP BY cnpj, t.days
