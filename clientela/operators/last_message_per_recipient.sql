-- Latest send time and row count per tenant, campaign type and recipient.
SELECT cnpj, campaign_type, user_id, MAX(sent_at) AS last_message_sent, COUNT(*) AS n_rows
FROM message_history GROUP BY cnpj, campaign_type, user_id
