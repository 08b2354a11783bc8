-- Order headers with date and hour.
SELECT order_id, o.order_date::DATE AS order_date, hour(o.order_date)::INT AS order_hour,
    o.* EXCLUDE (order_id, order_date),
    TIMESTAMP '2026-01-05 02:00:00' AS load_timestamp,
    date_trunc('second', o.order_date + INTERVAL 500 MILLISECOND) AS event_timestamp
FROM shop_orders o
