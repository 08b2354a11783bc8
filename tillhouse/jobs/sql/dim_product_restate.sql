-- The stored history after its last eight days were rerun with the revised catalog.
WITH sold AS (
    SELECT DISTINCT product_id, order_date::DATE AS date_key, unit_price
    FROM order_items JOIN shop_orders USING (order_id)
), original AS (
    SELECT *, unnest(generate_series(DATE '2025-09-29', DATE '2026-01-04', INTERVAL 1 DAY))::DATE AS date_key
    FROM products
), revised AS (
    SELECT *, unnest(generate_series(DATE '2025-12-29', DATE '2026-01-05', INTERVAL 1 DAY))::DATE AS date_key
    FROM products_revised
), listed AS (
    SELECT * FROM original ANTI JOIN revised USING (product_id, date_key)
    UNION ALL
    SELECT * FROM revised
)
SELECT product_id, product_category, product_brand, product_name,
    coalesce(unit_price, product_price) AS product_price, date_key
FROM listed LEFT JOIN sold USING (product_id, date_key)
