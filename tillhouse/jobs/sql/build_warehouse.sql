-- The rows that each model shows after a build for 2025-11-29.
WITH sold AS (
    SELECT DISTINCT product_id, order_date::DATE AS date_key, unit_price
    FROM order_items JOIN shop_orders USING (order_id)
)
SELECT 'dim_date' AS model, 'marts' AS layer, 'table' AS materialization,
    DATE '2030-12-31' - DATE '2025-01-01' AS row_count
UNION ALL SELECT 'dim_user', 'marts', 'table', count(*) FROM signup_events
UNION ALL SELECT 'dim_product', 'marts', 'table', count(*)
    FROM products p LEFT JOIN sold ON sold.product_id = p.product_id AND date_key = DATE '2025-11-29'
UNION ALL SELECT 'stg_login_events', 'staging', 'view', count(*) FROM login_events
UNION ALL SELECT 'stg_signup_events', 'staging', 'view', count(*) FROM signup_events
UNION ALL SELECT 'stg_session_events', 'staging', 'view', count(*) FROM session_events
UNION ALL SELECT 'stg_orders', 'staging', 'view', count(*) FROM shop_orders
UNION ALL SELECT 'stg_order_items', 'staging', 'view', count(*) FROM order_items
UNION ALL SELECT 'stg_products', 'staging', 'view', count(*) FROM products
UNION ALL SELECT 'stg_order_status_events', 'staging', 'view', count(*) FROM order_status_events
UNION ALL SELECT 'stg_refund_return_events', 'staging', 'view', count(*) FROM refund_return_events
