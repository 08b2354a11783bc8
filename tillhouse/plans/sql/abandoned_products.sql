-- What is left in the carts of sessions that never bought, replayed one event at a time.
WITH RECURSIVE moves AS (
    SELECT *, TRY(parameters ->> '$.product_id') AS product_id,
        TRY_CAST(TRY(parameters ->> '$.quantity') AS INT) AS quantity,
        TRY_CAST(TRY(parameters ->> '$.product_price') AS DECIMAL(10, 2)) AS unit_price,
        row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS step
    FROM session_events
    WHERE event_type IN ('add_to_cart', 'remove_from_cart')
        AND session_id IS NOT NULL AND event_time IS NOT NULL
        AND product_id IS NOT NULL AND quantity IS NOT NULL
), carts AS (
    SELECT DISTINCT session_id, 0::BIGINT AS step, []::BIGINT[] AS ids, []::VARCHAR[] AS labels FROM moves
    UNION ALL
    SELECT session_id, step,
        if(is_add, list_append(ids, event_id), [x FOR x, i IN ids IF i IS DISTINCT FROM hit]),
        if(is_add, list_append(labels, label), [x FOR x, i IN labels IF i IS DISTINCT FROM hit])
    FROM (
        SELECT m.*, ids, labels, event_type = 'add_to_cart' AS is_add, quantity || ' of ' || product_id AS label,
            if(event_type = 'remove_from_cart', list_position(labels, label), NULL) AS hit
        FROM carts JOIN moves m ON m.session_id = carts.session_id AND m.step = carts.step + 1
    )
), live AS (
    SELECT * FROM moves WHERE event_id IN (SELECT unnest(max_by(ids, step)) FROM carts GROUP BY session_id)
), abandoned AS (
    SELECT *, EXISTS (
        FROM shop_orders o JOIN order_items i USING (order_id)
        WHERE o.user_id = live.user_id AND i.product_id = live.product_id
            AND order_date > live.event_time AND order_date <= live.event_time + INTERVAL 168 HOUR
    ) AS is_recovered
    FROM live ANTI JOIN (FROM session_events WHERE event_type = 'purchase') USING (session_id)
)
SELECT product_id, count(DISTINCT session_id) AS sessions, count(*) AS abandoned_lines, sum(quantity)::BIGINT AS units,
    coalesce(sum(unit_price::DECIMAL(22, 2) * quantity), 0) AS abandoned_value,
    count(*) FILTER (is_recovered) AS recovered_lines
FROM abandoned
GROUP BY ALL
