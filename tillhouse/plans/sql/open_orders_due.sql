-- Open orders with their days in state and urgency.
WITH latest AS (
    SELECT * FROM order_status_events
    WHERE event_time <= TIMESTAMP '2026-01-05 02:00:00'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, status_event_id DESC) = 1
), open_orders AS (
    SELECT order_id, order_date
    FROM shop_orders ANTI JOIN (FROM order_status_events WHERE status IN ('final', 'refunded')) USING (order_id)
    WHERE order_date <= TIMESTAMP '2026-01-05 02:00:00'
), waits(status, fewest, most) AS (
    VALUES ('placed', 0, 1), ('processing', 1, 4), ('cancelled', 1, 3), ('shipped', 2, 5), ('delivered', 14, 14),
        ('returned', 1, 3)
)
SELECT order_id, order_date, coalesce(status, 'new') AS current_status, event_time AS status_timestamp,
    date_sub('day', coalesce(event_time, order_date), TIMESTAMP '2026-01-05 02:00:00')::INT AS days_in_state,
    CASE WHEN current_status = 'new' OR days_in_state BETWEEN fewest AND most THEN 'due'
        WHEN days_in_state < fewest THEN 'waiting'
        WHEN days_in_state > most THEN 'overdue'
        ELSE 'unknown' END AS urgency
FROM open_orders LEFT JOIN latest USING (order_id) LEFT JOIN waits USING (status)
