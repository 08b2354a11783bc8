-- Attempts and distinct users per day once all logins have arrived.
SELECT event_time::DATE AS event_date, count(*) AS events, count(DISTINCT user_id) AS unique_users
FROM login_events
WHERE event_time IS NOT NULL
GROUP BY ALL
