-- Dangling links and malformed identifiers.
WITH checks(check_name, rows_checked, null_rows, failed_rows) AS (
    SELECT 'login_user', count(*), count(*) - count(a.user_id), count(a.user_id) - count(b.user_id)
    FROM login_events a LEFT JOIN (SELECT DISTINCT user_id FROM signup_events) b USING (user_id)
    UNION ALL
    SELECT 'event_session', count(*), count(*) - count(a.session_id), count(a.session_id) - count(b.session_id)
    FROM session_events a LEFT JOIN (SELECT DISTINCT session_id FROM login_events) b USING (session_id)
    UNION ALL
    SELECT 'order_session', count(*), count(*) - count(a.session_id), count(a.session_id) - count(b.session_id)
    FROM shop_orders a LEFT JOIN (SELECT DISTINCT session_id FROM session_events) b USING (session_id)
    UNION ALL
    SELECT 'item_order', count(*), count(*) - count(a.order_id), count(a.order_id) - count(b.order_id)
    FROM order_items a LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) b USING (order_id)
    UNION ALL
    SELECT 'item_product', count(*), count(*) - count(a.product_id), count(a.product_id) - count(b.product_id)
    FROM order_items a LEFT JOIN (SELECT DISTINCT product_id FROM products) b USING (product_id)
    UNION ALL
    SELECT 'status_order', count(*), count(*) - count(a.order_id), count(a.order_id) - count(b.order_id)
    FROM order_status_events a LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) b USING (order_id)
    UNION ALL
    SELECT 'refund_order', count(*), count(*) - count(a.order_id), count(a.order_id) - count(b.order_id)
    FROM refund_return_events a LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) b USING (order_id)
    UNION ALL
    SELECT 'user_id_format', count(*), count(*) - count(user_id),
        count(*) FILTER (NOT regexp_full_match(user_id, '[0-9]{12}'))
    FROM signup_events
    UNION ALL
    SELECT 'order_id_format', count(*), count(*) - count(order_id),
        count(*) FILTER (NOT regexp_full_match(order_id, 'ORDER_[0-9A-F]{12}'))
    FROM shop_orders
    UNION ALL
    SELECT 'product_id_format', count(*), count(*) - count(product_id),
        count(*) FILTER (NOT regexp_full_match(product_id, 'PROD_[0-9]{4,}'))
    FROM products
)
SELECT * FROM checks
