WITH countries AS (
    SELECT user_id, country FROM signup_events QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY signup_id) = 1
), lines AS (
    SELECT date_trunc('month', order_date)::DATE AS sales_month, p.product_category, country, order_id, user_id,
           quantity, line_total
    FROM order_items JOIN shop_orders USING (order_id)
    LEFT JOIN products p USING (product_id) LEFT JOIN countries USING (user_id)
)
SELECT grouping(sales_month, product_category, country)::INTEGER AS rolled_up, sales_month, product_category, country,
       count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(line_total), 0) AS sales,
       count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyers
FROM lines GROUP BY CUBE (sales_month, product_category, country) HAVING count(*) > 0
