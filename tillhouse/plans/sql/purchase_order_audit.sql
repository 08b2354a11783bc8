-- Order ids whose purchase event, header and lines do not agree.
WITH purchases AS (
    SELECT TRY(parameters ->> '$.order_id') AS order_id, event_id, TRY(parameters -> '$.order_contents') AS contents
    FROM session_events
    WHERE event_type = 'purchase' AND order_id <> ''
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_id) = 1
), ids AS (
    SELECT order_id FROM purchases
    UNION SELECT order_id FROM shop_orders
    UNION SELECT order_id FROM order_items WHERE order_id IS NOT NULL
), compared AS (
    SELECT order_id, event_id,
        if(json_type(contents) = 'ARRAY', json_array_length(contents), NULL)::INT AS listed_lines,
        (SELECT count(*) FROM order_items i WHERE i.order_id = ids.order_id) AS stored_lines,
        order_id IN (SELECT order_id FROM shop_orders) AS has_header
    FROM ids LEFT JOIN purchases USING (order_id)
)
SELECT * EXCLUDE (has_header), CASE
    WHEN NOT has_header THEN if(stored_lines > 0, 'lines_without_header', 'not_booked')
    WHEN stored_lines = 0 THEN 'header_without_lines'
    WHEN event_id IS NULL THEN 'no_purchase_event'
    WHEN listed_lines IS DISTINCT FROM stored_lines THEN 'line_count_differs' END AS finding
FROM compared
WHERE finding IS NOT NULL
