-- Views, cart activity, sales and ratings of every catalog product.
WITH touches AS (
    SELECT event_type, user_id, TRY(parameters ->> '$.product_id') AS product_id,
        TRY_CAST(TRY(parameters ->> '$.rating') AS INT) AS rating
    FROM session_events
)
SELECT product_id, product_name,
    count(*) FILTER (event_type = 'product_view') AS views,
    count(DISTINCT user_id) FILTER (event_type = 'product_view') AS viewers,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
    count(*) FILTER (event_type = 'remove_from_cart') AS cart_removes,
    (SELECT coalesce(sum(quantity), 0)::BIGINT FROM order_items i WHERE i.product_id = p.product_id) AS units_sold,
    count(*) FILTER (event_type = 'review_submit' AND rating BETWEEN 1 AND 5) AS reviews,
    avg(rating) FILTER (event_type = 'review_submit' AND rating BETWEEN 1 AND 5) AS average_rating,
    cart_adds / nullif(views, 0) AS add_rate
FROM products p LEFT JOIN touches USING (product_id)
GROUP BY product_id, product_name
