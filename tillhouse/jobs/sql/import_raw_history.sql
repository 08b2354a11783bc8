WITH numbered(table_name, row_time, key) AS (
    SELECT 'login_events', event_time, event_id FROM login_events
    UNION ALL SELECT 'signup_events', event_time, signup_id FROM signup_events
    UNION ALL SELECT 'session_events', event_time, event_id FROM session_events
    UNION ALL SELECT 'order_items', order_date, order_item_id FROM order_items LEFT JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_status_events', event_time, status_event_id FROM order_status_events
    UNION ALL SELECT 'refund_return_events', event_date, event_id FROM refund_return_events
), named(table_name, row_time, key) AS (
    SELECT 'shop_orders', order_date, order_id FROM shop_orders
    UNION ALL SELECT 'products', NULL, product_id FROM products
)
SELECT table_name, row_time::DATE AS row_date, count(*) AS row_count,
       min(key)::VARCHAR AS first_key, max(key)::VARCHAR AS last_key
FROM numbered GROUP BY 1, 2
UNION ALL
SELECT table_name, row_time::DATE, count(*), min(key), max(key) FROM named GROUP BY 1, 2
