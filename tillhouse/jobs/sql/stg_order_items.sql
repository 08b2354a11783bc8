-- Order lines with the load time.
SELECT *, TIMESTAMP '2026-01-05 02:00:00' AS load_timestamp
FROM order_items
