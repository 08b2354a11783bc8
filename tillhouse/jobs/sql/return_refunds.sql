-- The missing payouts of orders that were refunded after a return. The list is the same JSON value, but may be spelled
-- differently.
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
), requests AS (
    SELECT * FROM return_requests QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY request_id) = 1
), lines AS (
    SELECT *, unit_price::DECIMAL(22, 2) * quantity AS amount
    FROM order_items JOIN requests USING (order_item_id)
    WHERE amount IS NOT NULL
)
SELECT order_id, 'return' AS event_type, event_date, count(*) AS line_count,
    TRY_CAST(sum(amount) AS DECIMAL(10, 2)) AS refund_amount,
    first(reason ORDER BY request_id) AS reason, 'completed' AS status,
    to_json(list(
        struct_pack(product_id, product_name, product_category, quantity, unit_price, refund_amount := amount)
        ORDER BY order_item_id
    ))::VARCHAR AS returned_items
FROM unpaid JOIN lines USING (order_id)
WHERE cause = 'returned'
GROUP BY order_id, event_date
