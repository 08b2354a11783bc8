-- Each product's runs of consecutive days at one price.
WITH sold AS (
    SELECT DISTINCT product_id, order_date::DATE AS date_key, unit_price
    FROM order_items JOIN shop_orders USING (order_id)
), listed AS (
    SELECT *, unnest(generate_series(DATE '2025-09-29', DATE '2026-01-05', INTERVAL 1 DAY))::DATE AS date_key
    FROM products
), daily AS (
    SELECT product_id, date_key, coalesce(max(unit_price), max(product_price)) AS product_price
    FROM listed LEFT JOIN sold USING (product_id, date_key)
    GROUP BY ALL
), runs AS (
    SELECT *, date_key - row_number() OVER (PARTITION BY product_id, product_price ORDER BY date_key)::INT AS run
    FROM daily
)
SELECT product_id, min(date_key) AS valid_from, max(date_key) AS valid_to, product_price,
    lag(product_price) OVER (PARTITION BY product_id ORDER BY min(date_key)) AS previous_price,
    valid_to = DATE '2026-01-05' AS is_current
FROM runs
GROUP BY product_id, product_price, run
