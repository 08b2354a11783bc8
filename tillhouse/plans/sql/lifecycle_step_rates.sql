-- How often, and after how long, each allowed step of the lifecycle is taken.
WITH moves AS (
    SELECT lag(status, 1, 'new') OVER history AS from_status, status AS to_status,
        date_diff('microsecond', lag(event_time) OVER history, event_time) / 1e6 / 3600 AS waited
    FROM order_status_events
    WHERE order_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW history AS (PARTITION BY order_id ORDER BY event_time, status_event_id)
)
SELECT from_status, to_status, count(*) AS steps,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS step_share,
    min(waited) AS min_hours, avg(waited) AS mean_hours, max(waited) AS max_hours
FROM moves
WHERE [from_status, to_status] IN (
    ['new', 'placed'], ['placed', 'processing'], ['processing', 'cancelled'], ['processing', 'shipped'],
    ['shipped', 'delivered'], ['delivered', 'returned'], ['delivered', 'final'], ['cancelled', 'refunded'],
    ['returned', 'refunded']
)
GROUP BY from_status, to_status
