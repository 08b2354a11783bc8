-- The catalog on 2025-11-29, at that day's sold prices.
WITH sold AS (
    SELECT DISTINCT product_id, order_date::DATE AS date_key, unit_price
    FROM order_items JOIN shop_orders USING (order_id)
), listed AS (
    SELECT *, DATE '2025-11-29' AS date_key FROM products
)
SELECT product_id, product_category, product_brand, product_name,
    coalesce(unit_price, product_price) AS product_price, date_key
FROM listed LEFT JOIN sold USING (product_id, date_key)
