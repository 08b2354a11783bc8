-- The catalog on every day of the history, at each day's sold prices.
WITH sold AS (
    SELECT DISTINCT product_id, order_date::DATE AS date_key, unit_price
    FROM order_items JOIN shop_orders USING (order_id)
), listed AS (
    SELECT *, unnest(generate_series(DATE '2025-09-29', DATE '2026-01-05', INTERVAL 1 DAY))::DATE AS date_key
    FROM products
)
SELECT product_id, product_category, product_brand, product_name,
    coalesce(unit_price, product_price) AS product_price, date_key
FROM listed LEFT JOIN sold USING (product_id, date_key)
