-- The numbered lines of purchases that have neither an order nor lines yet.
WITH purchases AS (
    SELECT *, TRY(parameters ->> '$.order_id') AS order_id, TRY(parameters -> '$.order_contents[*]') AS contents
    FROM session_events
    WHERE event_type = 'purchase' AND order_id <> ''
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_id) = 1
), elements AS (
    SELECT *, unnest(contents) AS element, generate_subscripts(contents, 1) AS place
    FROM purchases ANTI JOIN shop_orders USING (order_id)
), lines AS (
    SELECT *, TRY_CAST(element ->> '$.quantity' AS INT) AS quantity,
        round(TRY_CAST(element ->> '$.price' AS DECIMAL(38, 18)), 2)::DECIMAL(22, 2) AS price
    FROM elements
    QUALIFY bool_and(quantity IS NOT NULL AND price IS NOT NULL) OVER (PARTITION BY event_id)
)
SELECT (SELECT coalesce(max(order_item_id), 0) FROM order_items) + row_number() OVER (ORDER BY event_id, place)
        AS order_item_id,
    order_id,
    element ->> '$.product_id' AS product_id,
    element ->> '$.product_name' AS product_name,
    element ->> '$.product_category' AS product_category,
    quantity,
    TRY_CAST(price AS DECIMAL(10, 2)) AS unit_price,
    TRY_CAST(price * quantity AS DECIMAL(10, 2)) AS line_total
FROM lines ANTI JOIN order_items USING (order_id)
