-- The status log with each order's first shipment copied onto its deliveries.
WITH shipments AS (
    SELECT * FROM order_status_events
    WHERE status = 'shipped'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time NULLS LAST, status_event_id) = 1
)
SELECT e.status_event_id, e.order_id, e.status, e.event_time,
    if(s.status_event_id IS NULL, e.tracking_number, s.tracking_number) AS tracking_number,
    if(s.status_event_id IS NULL, e.carrier, s.carrier) AS carrier,
    s.status_event_id AS shipment_event_id
FROM order_status_events e LEFT JOIN shipments s ON s.order_id = e.order_id AND e.status = 'delivered'
