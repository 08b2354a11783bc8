-- The clickstream with date and hour.
SELECT event_id, event_time::DATE AS session_date, hour(event_time)::INT AS session_hour,
    user_id, session_id, event_type, parameters,
    TIMESTAMP '2026-01-05 02:00:00' AS load_timestamp,
    date_trunc('second', event_time + INTERVAL 500 MILLISECOND) AS event_timestamp
FROM session_events
