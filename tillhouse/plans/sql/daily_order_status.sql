-- The status of every order at each midnight, each worked out on its own.
WITH days AS (
    SELECT unnest(generate_series(DATE '2025-09-29', DATE '2026-01-05', INTERVAL 1 DAY))::DATE AS snapshot_date
)
SELECT snapshot_date, o.order_id, coalesce(status, 'new') AS current_status, event_time AS status_timestamp
FROM days
JOIN shop_orders o ON order_date <= snapshot_date
LEFT JOIN order_status_events e ON e.order_id = o.order_id AND event_time <= snapshot_date
QUALIFY row_number() OVER (PARTITION BY snapshot_date, o.order_id ORDER BY event_time DESC, status_event_id DESC) = 1
