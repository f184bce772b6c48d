-- The customer register of every tenant.
SELECT * FROM clientes
