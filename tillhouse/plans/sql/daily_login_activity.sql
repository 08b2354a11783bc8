-- Login attempts and distinct users for every day, quiet days included.
WITH days AS (
    SELECT unnest(generate_series(min(event_time::DATE), max(event_time::DATE), INTERVAL 1 DAY))::DATE AS event_date
    FROM login_events
)
SELECT event_date, count(event_id) AS events, count(DISTINCT user_id) AS unique_users
FROM days LEFT JOIN login_events ON event_time::DATE = event_date
GROUP BY ALL
