-- The birthday campaign's log rows, any status.
SELECT * FROM message_history WHERE campaign_type = 'birthday'
