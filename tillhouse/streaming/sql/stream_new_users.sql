-- The users without a signup once all logins have arrived.
SELECT user_id, min(event_time) AS first_login
FROM login_events ANTI JOIN signup_events USING (user_id)
GROUP BY ALL
