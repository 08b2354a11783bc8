WITH activity AS (
    SELECT user_id, event_time::DATE AS activity_date, 'login' AS kind, status FROM login_events
    UNION ALL BY NAME
    SELECT user_id, event_time::DATE AS activity_date, session_id, event_type FROM session_events
    UNION ALL BY NAME
    SELECT user_id, order_date::DATE AS activity_date, 'order' AS kind, total FROM shop_orders
    UNION ALL BY NAME
    SELECT user_id, event_date::DATE AS activity_date, refund_amount
    FROM refund_return_events JOIN shop_orders USING (order_id) WHERE status = 'completed'
), days AS (
    SELECT user_id, activity_date, count(*) FILTER (kind = 'login') AS logins,
           count(*) FILTER (status = 'failed') AS failed_logins, count(DISTINCT session_id) AS sessions,
           count(*) FILTER (event_type = 'product_view') AS product_views,
           count(*) FILTER (event_type = 'add_to_cart') AS cart_adds, count(*) FILTER (kind = 'order') AS order_count,
           coalesce(sum(total), 0) AS revenue, coalesce(sum(refund_amount), 0) AS refunds
    FROM activity WHERE user_id IS NOT NULL AND activity_date IS NOT NULL GROUP BY 1, 2
)
SELECT *, sum(revenue - refunds) OVER so_far AS running_net,
       (activity_date - lag(activity_date) OVER so_far)::INTEGER AS days_since_active
FROM days WINDOW so_far AS (PARTITION BY user_id ORDER BY activity_date)
