-- Distinct users in the 1, 7 and 28 days that end with each day, each window counted on its own.
WITH visits AS (
    SELECT DISTINCT user_id, event_time::DATE AS seen
    FROM login_events
    WHERE status = 'success' AND user_id IS NOT NULL AND event_time IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS activity_date
    FROM visits
)
SELECT activity_date,
    count(DISTINCT user_id) FILTER (seen = activity_date) AS users_1d,
    count(DISTINCT user_id) FILTER (seen > activity_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    users_1d / nullif(users_28d, 0) AS stickiness
FROM days LEFT JOIN visits ON seen BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
