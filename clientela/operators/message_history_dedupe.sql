-- Each distinct log row once.
SELECT DISTINCT * FROM message_history
