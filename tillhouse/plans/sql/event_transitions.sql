-- The moves between event types; null stands for entering and for leaving.
WITH steps AS (
    SELECT event_type, lead(event_type) OVER visit AS next_type, row_number() OVER visit AS step,
        date_diff('microsecond', event_time, lead(event_time) OVER visit) AS micros
    FROM session_events
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL AND event_type <> 'review_submit'
    WINDOW visit AS (PARTITION BY session_id ORDER BY event_time, event_id)
), all_moves AS (
    SELECT event_type AS from_type, next_type AS to_type, micros FROM steps
    UNION ALL
    SELECT NULL, event_type, NULL FROM steps WHERE step = 1
)
SELECT from_type, to_type, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS move_share,
    sum(micros) / 1e6 / count(*) AS mean_seconds
FROM all_moves
GROUP BY from_type, to_type
