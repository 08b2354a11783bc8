-- Signups with date, hour and full name.
SELECT signup_id, user_id, event_time::DATE AS signup_date, hour(event_time)::INT AS signup_hour,
    signup_method, email, first_name, last_name, first_name || ' ' || last_name AS full_name,
    address, country, city, state, postal_code,
    TIMESTAMP '2026-01-05 02:00:00' AS load_timestamp,
    date_trunc('second', event_time + INTERVAL 500 MILLISECOND) AS event_timestamp
FROM signup_events
