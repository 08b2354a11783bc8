-- The outcome of each record of the product feed, and the listing that it is stored as.
WITH texts AS (
    SELECT DISTINCT record_id, coalesce(TRY(json_type(body)) = 'OBJECT', false) AS is_object,
        TRY(body ->> '$.product_id') AS product_id,
        TRY(body ->> '$.product_name') AS product_name,
        TRY(body ->> '$.product_category') AS product_category,
        TRY(body ->> '$.product_price') AS price_text,
        TRY(body ->> '$.product_brand') AS product_brand,
        TRY(body ->> '$.created_at') AS time_text
    FROM inbound_records
    WHERE feed = 'product'
), records AS (
    SELECT *, CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
        THEN TRY_CAST(time_text AS TIMESTAMP) END AS created_at
    FROM texts
), checked AS (
    SELECT *, TRY_CAST(round(TRY_CAST(price_text AS DECIMAL(38, 18)), 2) AS DECIMAL(10, 2)) AS product_price, CASE
        WHEN NOT is_object THEN 'bad_json'
        WHEN time_text IS NOT NULL AND created_at IS NULL THEN 'bad_time'
        WHEN length(product_id) > 20 OR length(product_name) > 200
            OR greatest(length(product_category), length(product_brand)) > 100 THEN 'too_long'
        WHEN price_text IS NOT NULL AND product_price IS NULL THEN 'bad_price'
        WHEN product_id IS NULL THEN 'null_key'
        WHEN product_id IN (SELECT product_id FROM products) THEN 'duplicate_key' END AS fault
    FROM records
), judged AS (
    SELECT *, coalesce(
        fault, if(record_id > min(record_id) OVER (PARTITION BY product_id, fault), 'duplicate_key', 'loaded')
    ) AS outcome
    FROM checked
), stored AS (
    SELECT record_id, product_id, product_name, product_category, product_price, product_brand,
        coalesce(created_at, TIMESTAMP '2026-01-05 02:00:00') AS created_at
    FROM judged
    WHERE outcome = 'loaded'
)
SELECT record_id, outcome, stored.* EXCLUDE (record_id)
FROM judged LEFT JOIN stored USING (record_id)
