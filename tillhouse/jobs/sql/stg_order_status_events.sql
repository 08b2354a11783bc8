-- The status log with date and hour.
SELECT status_event_id, event_time::DATE AS order_status_date, hour(event_time)::INT AS order_status_hour,
    * EXCLUDE (status_event_id, event_time),
    TIMESTAMP '2026-01-05 02:00:00' AS load_timestamp,
    date_trunc('second', event_time + INTERVAL 500 MILLISECOND) AS event_timestamp
FROM order_status_events
