-- Each user's login figures from one pass over all rows.
SELECT user_id, min(event_time)::DATE AS first_login_date, max(event_time)::DATE AS last_login_date,
    count(event_time) AS total_logins, count(DISTINCT event_time::DATE) AS login_days, max(event_id) AS last_event_id
FROM login_events
WHERE user_id IS NOT NULL
GROUP BY ALL
