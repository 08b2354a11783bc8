-- Lines and units per day, product and price once all lines have arrived.
SELECT order_date::DATE AS sale_date, product_id, unit_price, count(*) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS units
FROM order_items JOIN shop_orders USING (order_id)
WHERE product_id IS NOT NULL AND unit_price IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
