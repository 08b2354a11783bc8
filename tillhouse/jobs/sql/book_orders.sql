-- The priced headers of purchases that have no order yet.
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
), quotes AS (
    SELECT * FROM checkout_terms QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY quote_id DESC) = 1
), priced AS (
    SELECT order_id, order_date, user_id, session_id, subtotal,
        round(subtotal * coalesce(discount_rate, 0), 2) AS discount_amount,
        round((subtotal - discount_amount) * 0.08, 2) AS tax,
        coalesce(quotes.shipping, 0) AS shipping
    FROM (
        SELECT order_id, event_time AS order_date, user_id, session_id, sum(price * quantity) AS subtotal
        FROM lines GROUP BY ALL
    ) LEFT JOIN quotes USING (order_id)
)
SELECT order_id, order_date, user_id, session_id,
    TRY_CAST(subtotal AS DECIMAL(10, 2)) AS subtotal,
    TRY_CAST(discount_amount AS DECIMAL(10, 2)) AS discount_amount,
    TRY_CAST(tax AS DECIMAL(10, 2)) AS tax,
    TRY_CAST(shipping AS DECIMAL(10, 2)) AS shipping,
    TRY_CAST(subtotal - discount_amount + tax + shipping AS DECIMAL(10, 2)) AS total
FROM priced
