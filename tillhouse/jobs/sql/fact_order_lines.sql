-- Every line of a known order with its date key, buyer, brand and status.
WITH latest AS (
    SELECT * FROM order_status_events
    WHERE event_time <= TIMESTAMP '2026-01-05 02:00:00'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, status_event_id DESC) = 1
), numbers AS (
    SELECT order_id, row_number() OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS user_order_number
    FROM shop_orders
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL
), first_signups AS (
    SELECT * FROM signup_events QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY signup_id) = 1
)
SELECT order_item_id, order_id, product_id, quantity, line_total, user_id,
    strftime(order_date, '%Y%m%d')::INT AS date_key, user_order_number, product_brand,
    product_price AS catalog_price, country AS signup_country, coalesce(status, 'new') AS current_status
FROM order_items
JOIN shop_orders USING (order_id)
LEFT JOIN numbers USING (order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN first_signups USING (user_id)
LEFT JOIN latest USING (order_id)
