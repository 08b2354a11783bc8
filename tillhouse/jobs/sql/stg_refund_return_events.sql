-- Payouts with date and hour.
SELECT event_id, event_date::DATE AS refund_return_date, hour(event_date)::INT AS refund_return_hour,
    * EXCLUDE (event_id, event_date),
    TIMESTAMP '2026-01-05 02:00:00' AS load_timestamp,
    date_trunc('second', event_date + INTERVAL 500 MILLISECOND) AS event_timestamp
FROM refund_return_events
