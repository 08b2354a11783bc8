-- The users of the login history, then those that the signup feed announces.
SELECT DISTINCT user_id, 'known' AS origin FROM login_events
UNION ALL
SELECT DISTINCT TRY(body ->> '$.user_id') AS user_id, 'new'
FROM inbound_records
WHERE feed = 'signup' AND user_id IS NOT NULL
