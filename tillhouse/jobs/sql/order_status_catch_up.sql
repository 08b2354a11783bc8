-- Thirty timed passes, each worked out on its own; an order's first step is the one that is stored.
WITH passes AS (
    SELECT n::INT AS pass_number, (n - 1)::INT + coalesce(
        (SELECT max(event_time)::DATE + 1 FROM order_status_events), (SELECT min(order_date)::DATE FROM shop_orders)
    ) AS pass_date
    FROM generate_series(1, 30) numbers(n)
), states AS (
    SELECT o.order_id, o.order_date, passes.*, e.status AS held, e.event_time AS since
    FROM shop_orders o
    ANTI JOIN (FROM order_status_events WHERE status IN ('final', 'refunded')) USING (order_id)
    JOIN passes ON o.order_date <= pass_date
    LEFT JOIN order_status_events e ON e.order_id = o.order_id AND e.event_time <= pass_date AND e.status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o.order_id, pass_number ORDER BY since DESC, status_event_id DESC) = 1
)
SELECT order_id, if(held IS NULL, 'placed', 'final') AS status,
    if(held IS NULL, order_date, since + INTERVAL 14 DAY) AS event_time, pass_number, pass_date
FROM states
WHERE held IS NULL OR (held = 'delivered' AND since + INTERVAL 336 HOUR <= pass_date)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pass_number) = 1
