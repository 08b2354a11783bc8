-- Each status event with the one before it.
SELECT status_event_id, order_id, event_time, lag(status, 1, 'new') OVER history AS from_status, status AS to_status,
    date_diff('microsecond', lag(event_time) OVER history, event_time) / 1e6 AS dwell_seconds,
    coalesce([from_status, to_status] IN (
        ['new', 'placed'], ['placed', 'processing'], ['processing', 'cancelled'], ['processing', 'shipped'],
        ['shipped', 'delivered'], ['delivered', 'returned'], ['delivered', 'final'], ['cancelled', 'refunded'],
        ['returned', 'refunded']
    ), false) AS is_allowed
FROM order_status_events
WHERE order_id IS NOT NULL AND event_time IS NOT NULL
WINDOW history AS (PARTITION BY order_id ORDER BY event_time, status_event_id)
