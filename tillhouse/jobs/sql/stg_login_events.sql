-- Logins with date, hour and the device facts from their payload.
SELECT event_id, event_time::DATE AS event_date, hour(event_time)::INT AS event_hour,
    user_id, session_id, status, ip_address,
    TRY(parameters ->> '$.device_type') AS device_type,
    TRY(parameters ->> '$.app_version') AS app_version,
    TRY(parameters ->> '$.country') AS country,
    TRY(parameters ->> '$.login_method') AS login_method,
    TRY(parameters ->> '$.os') AS operating_system,
    TRY(parameters ->> '$.mac_address') AS mac_address,
    TIMESTAMP '2026-01-05 02:00:00' AS load_timestamp,
    date_trunc('second', event_time + INTERVAL 500 MILLISECOND) AS event_timestamp
FROM login_events
