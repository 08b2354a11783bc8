-- Each checkout beside its cart, replayed one event at a time.
WITH RECURSIVE moves AS (
    SELECT *, TRY(parameters ->> '$.product_id') AS product_id,
        TRY_CAST(TRY(parameters ->> '$.quantity') AS INT) AS quantity,
        TRY_CAST(TRY(parameters ->> '$.product_price') AS DECIMAL(10, 2)) AS unit_price,
        row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS step
    FROM session_events
    WHERE event_type IN ('add_to_cart', 'remove_from_cart', 'checkout_start')
        AND session_id IS NOT NULL AND event_time IS NOT NULL
        AND (event_type = 'checkout_start' OR (product_id IS NOT NULL AND quantity IS NOT NULL))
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
), checkouts AS (
    SELECT * FROM moves JOIN carts USING (session_id, step) WHERE event_type = 'checkout_start'
), totals AS (
    SELECT held.event_id, sum(unit_price::DECIMAL(22, 2) * quantity) AS total
    FROM (SELECT event_id, unnest(ids) AS line FROM checkouts) held JOIN moves ON moves.event_id = line
    GROUP BY ALL
)
SELECT event_id, session_id, len(ids) AS items_count, coalesce(total, 0) AS cart_total,
    TRY_CAST(TRY(parameters ->> '$.items_count') AS INT) AS logged_items_count,
    TRY_CAST(TRY(parameters ->> '$.cart_total') AS DECIMAL(10, 2)) AS logged_cart_total,
    coalesce(items_count = logged_items_count AND cart_total = logged_cart_total, false) AS agrees
FROM checkouts LEFT JOIN totals USING (event_id)
