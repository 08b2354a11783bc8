-- When each order first reached each status.
SELECT order_id, order_date,
    min(event_time) FILTER (status = 'placed') AS placed_at,
    min(event_time) FILTER (status = 'processing') AS processing_at,
    min(event_time) FILTER (status = 'shipped') AS shipped_at,
    min(event_time) FILTER (status = 'delivered') AS delivered_at,
    min(event_time) FILTER (status = 'cancelled') AS cancelled_at,
    min(event_time) FILTER (status = 'returned') AS returned_at,
    min(event_time) FILTER (status = 'refunded') AS refunded_at,
    min(event_time) FILTER (status = 'final') AS final_at,
    date_diff('microsecond', order_date, shipped_at) / 1e6 / 3600 AS hours_to_ship,
    date_diff('microsecond', shipped_at, delivered_at) / 1e6 / 3600 AS hours_in_transit
FROM shop_orders LEFT JOIN order_status_events USING (order_id)
GROUP BY order_id, order_date
