-- Customer rows whose stored birth month and day are 09-15.
SELECT * FROM clientes
WHERE dataNascimento IS NOT NULL AND month(dataNascimento) = 9 AND day(dataNascimento) = 15
