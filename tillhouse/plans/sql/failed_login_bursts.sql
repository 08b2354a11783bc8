-- Runs of five or more failed logins, each within ten minutes of the one before.
WITH failed AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER account + INTERVAL 600 SECOND, true) AS opens
    FROM login_events
    WHERE status = 'failed' AND user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW account AS (PARTITION BY user_id ORDER BY event_time, event_id)
), runs AS (
    SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS failures,
        count(DISTINCT ip_address) AS addresses
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS run FROM failed)
    GROUP BY user_id, run
)
SELECT *, EXISTS (
    FROM login_events l
    WHERE l.user_id = runs.user_id AND status = 'success'
        AND event_time BETWEEN ended_at AND ended_at + INTERVAL 600 SECOND
) AS then_succeeded
FROM runs
WHERE failures >= 5
