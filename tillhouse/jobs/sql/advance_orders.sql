-- The placed and final events that the timed pass of the nightly run adds.
WITH latest AS (
    SELECT * FROM order_status_events
    WHERE event_time <= TIMESTAMP '2026-01-05 02:00:00' AND status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, status_event_id DESC) = 1
), open_orders AS (
    SELECT order_id, order_date
    FROM shop_orders ANTI JOIN (FROM order_status_events WHERE status IN ('final', 'refunded')) USING (order_id)
    WHERE order_date <= TIMESTAMP '2026-01-05 02:00:00'
), steps AS (
    SELECT order_id, 'placed' AS status, order_date AS event_time
    FROM open_orders ANTI JOIN latest USING (order_id)
    UNION ALL
    SELECT order_id, 'final', event_time + INTERVAL 14 DAY
    FROM open_orders JOIN latest USING (order_id)
    WHERE status = 'delivered' AND event_time + INTERVAL 336 HOUR <= TIMESTAMP '2026-01-05 02:00:00'
)
SELECT (SELECT coalesce(max(status_event_id), 0) FROM order_status_events) + row_number() OVER (ORDER BY order_id)
    AS status_event_id, *
FROM steps
