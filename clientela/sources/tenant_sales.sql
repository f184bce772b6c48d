-- The sales of every tenant, uncleaned.
SELECT * FROM vendas
