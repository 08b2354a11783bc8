-- The newest event of each order once all events have arrived.
SELECT order_id, status_event_id, status, event_time AS status_timestamp
FROM order_status_events
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC NULLS LAST, status_event_id DESC) = 1
