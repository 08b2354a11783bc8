-- The missing payouts of orders that were refunded after a cancellation.
WITH history AS (
    SELECT *, last_value(if(status IN ('cancelled', 'returned'), status, NULL) IGNORE NULLS)
        OVER (PARTITION BY order_id ORDER BY event_time, status_event_id) AS cause
    FROM order_status_events
    WHERE event_time IS NOT NULL
), unpaid AS (
    SELECT order_id, event_time AS event_date, cause
    FROM history ANTI JOIN refund_return_events USING (order_id)
    WHERE status = 'refunded'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, status_event_id) = 1
)
SELECT order_id, 'refund' AS event_type, event_date, total AS refund_amount,
    'customer_cancelled' AS reason, 'completed' AS status
FROM unpaid JOIN shop_orders USING (order_id)
WHERE cause = 'cancelled'
