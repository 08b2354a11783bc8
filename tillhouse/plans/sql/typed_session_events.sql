-- The clickstream with every payload key as a typed column.
SELECT * EXCLUDE (parameters),
    TRY(parameters ->> '$.page_name') AS page_name,
    TRY(parameters ->> '$.page_url') AS page_url,
    TRY(parameters ->> '$.referrer_url') AS referrer_url,
    TRY(parameters ->> '$.search_query') AS search_query,
    TRY_CAST(TRY(parameters ->> '$.results_count') AS INT) AS results_count,
    TRY(parameters ->> '$.product_id') AS product_id,
    TRY(parameters ->> '$.product_name') AS product_name,
    TRY(parameters ->> '$.product_category') AS product_category,
    TRY_CAST(TRY(parameters ->> '$.product_price') AS DECIMAL(10, 2)) AS product_price,
    TRY_CAST(TRY(parameters ->> '$.quantity') AS INT) AS quantity,
    TRY_CAST(TRY(parameters ->> '$.cart_total') AS DECIMAL(10, 2)) AS cart_total,
    TRY_CAST(TRY(parameters ->> '$.items_count') AS INT) AS items_count,
    TRY(parameters ->> '$.order_id') AS order_id,
    CASE WHEN TRY(json_type(parameters, '$.order_contents')) = 'ARRAY' THEN [
        {
            'product_id': line ->> '$.product_id',
            'product_name': line ->> '$.product_name',
            'product_category': line ->> '$.product_category',
            'quantity': TRY_CAST(line ->> '$.quantity' AS INT),
            'price': TRY_CAST(line ->> '$.price' AS DECIMAL(10, 2))
        } FOR line IN json_extract(parameters, '$.order_contents[*]')
    ] END AS order_contents,
    TRY_CAST(TRY(parameters ->> '$.rating') AS INT) AS rating,
    TRY_CAST(TRY(parameters ->> '$.review_length') AS INT) AS review_length
FROM session_events
