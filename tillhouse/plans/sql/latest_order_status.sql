-- The newest status event of every order.
SELECT order_id, status_event_id, status, event_time AS status_timestamp
FROM shop_orders LEFT JOIN order_status_events USING (order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC NULLS LAST, status_event_id DESC) = 1
