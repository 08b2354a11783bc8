-- Users who have logged in but have no signup, earliest first.
SELECT user_id, min(event_time) AS first_login
FROM login_events ANTI JOIN signup_events USING (user_id)
GROUP BY ALL
ORDER BY first_login NULLS LAST, user_id NULLS FIRST
