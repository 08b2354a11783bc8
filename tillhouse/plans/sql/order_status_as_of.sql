-- The status of every order at 2025-12-01 00:00:00.
WITH latest AS (
    SELECT * FROM order_status_events
    WHERE event_time <= TIMESTAMP '2025-12-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, status_event_id DESC) = 1
)
SELECT order_id, order_date, coalesce(status, 'new') AS current_status, event_time AS status_timestamp
FROM shop_orders LEFT JOIN latest USING (order_id)
WHERE order_date <= TIMESTAMP '2025-12-01'
