-- The message log of every tenant and campaign type.
SELECT * FROM message_history
