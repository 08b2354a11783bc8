-- For each open order, the earliest notice that takes it one allowed step on.
WITH texts AS (
    SELECT DISTINCT record_id, coalesce(TRY(json_type(body)) = 'OBJECT', false) AS is_object,
        TRY(body ->> '$.order_id') AS order_id,
        TRY(body ->> '$.status') AS status,
        TRY(body ->> '$.event_time') AS time_text,
        TRY(body ->> '$.tracking_number') AS tracking_number,
        TRY(body ->> '$.carrier') AS carrier,
        TRY(body ->> '$.notes') AS notes
    FROM inbound_records
    WHERE feed = 'status'
), records AS (
    SELECT *, CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
        THEN TRY_CAST(time_text AS TIMESTAMP) END AS event_time
    FROM texts
), latest AS (
    SELECT * FROM order_status_events
    WHERE event_time <= TIMESTAMP '2026-01-05 02:00:00'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, status_event_id DESC) = 1
), open_orders AS (
    SELECT order_id, order_date
    FROM shop_orders ANTI JOIN (FROM order_status_events WHERE status IN ('final', 'refunded')) USING (order_id)
    WHERE order_date <= TIMESTAMP '2026-01-05 02:00:00'
), shipments AS (
    SELECT * FROM order_status_events
    WHERE status = 'shipped'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time NULLS LAST, status_event_id) = 1
)
SELECT order_id, latest.status AS from_status, n.record_id, n.status, n.event_time,
    if(n.status = 'delivered', shipments.tracking_number, n.tracking_number) AS tracking_number,
    if(n.status = 'delivered', shipments.carrier, n.carrier) AS carrier,
    n.notes
FROM open_orders JOIN latest USING (order_id) JOIN records n USING (order_id) LEFT JOIN shipments USING (order_id)
WHERE n.event_time BETWEEN latest.event_time AND TIMESTAMP '2026-01-05 02:00:00'
    AND coalesce(length(n.tracking_number), 0) <= 100 AND coalesce(length(n.carrier), 0) <= 50
    AND [latest.status, n.status] IN (
        ['placed', 'processing'], ['processing', 'cancelled'], ['processing', 'shipped'], ['shipped', 'delivered'],
        ['delivered', 'returned'], ['cancelled', 'refunded'], ['returned', 'refunded']
    )
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY n.event_time, n.record_id) = 1
