-- The catalog with its creation time rounded to the second.
SELECT * EXCLUDE (created_at),
    TIMESTAMP '2026-01-05 02:00:00' AS load_timestamp,
    date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS created_timestamp
FROM products
