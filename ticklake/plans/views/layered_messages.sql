-- Each raw message once for every layer that holds it.
SELECT 'bronze' AS layer, * FROM messages
UNION ALL SELECT 'silver', * FROM messages WHERE arrival IN (SELECT arrival FROM silver_messages)
UNION ALL SELECT 'dlq', * FROM messages WHERE NOT is_valid
