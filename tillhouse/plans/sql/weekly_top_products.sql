-- The five best sellers of each week and category.
WITH weekly AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, p.product_category, product_id,
        sum(line_total) AS revenue, count(DISTINCT order_id) AS order_count
    FROM order_items JOIN shop_orders USING (order_id) JOIN products p USING (product_id)
    WHERE line_total IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, product_category,
    row_number() OVER (PARTITION BY week_start, product_category ORDER BY revenue DESC, product_id)::INT AS sales_rank,
    product_id, revenue, order_count
FROM weekly
QUALIFY sales_rank <= 5
