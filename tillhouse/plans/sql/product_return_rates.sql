-- Units returned against units sold, and the main reason.
WITH first_returns AS (
    SELECT * FROM refund_return_events
    WHERE event_type = 'return' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_id) = 1
), lines AS (
    SELECT reason, line ->> '$.product_id' AS product_id, TRY_CAST(line ->> '$.quantity' AS INT) AS quantity,
        TRY_CAST(line ->> '$.refund_amount' AS DECIMAL(10, 2)) AS amount
    FROM (SELECT reason, unnest(TRY(returned_items -> '$[*]')) AS line FROM first_returns)
), sold AS (
    SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS units_sold
    FROM (SELECT product_id, quantity FROM order_items UNION ALL SELECT product_id, 0 FROM lines)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, units_sold, count(lines.product_id) AS returned_lines,
    coalesce(sum(quantity), 0)::BIGINT AS units_returned, coalesce(sum(amount), 0) AS refunded_amount,
    if(units_sold > 0, units_returned / units_sold, NULL) AS return_rate,
    (
        SELECT reason FROM lines own WHERE own.product_id = sold.product_id AND reason IS NOT NULL
        GROUP BY reason ORDER BY count(*) DESC, reason LIMIT 1
    ) AS top_reason
FROM sold LEFT JOIN lines USING (product_id)
GROUP BY product_id, units_sold
