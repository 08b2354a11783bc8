-- The outcome of each record of the login feed, and the row that it is stored as. The payload is the same JSON value,
-- but may be spelled differently.
WITH texts AS (
    SELECT DISTINCT record_id, coalesce(TRY(json_type(body)) = 'OBJECT', false) AS is_object,
        TRY(body ->> '$.event_time') AS time_text,
        TRY(body ->> '$.user_id') AS user_id,
        TRY(body ->> '$.session_id') AS session_id,
        TRY(body ->> '$.status') AS status,
        TRY(body ->> '$.ip_address') AS ip_address,
        nullif(TRY(body -> '$.parameters')::VARCHAR, 'null') AS parameters
    FROM inbound_records
    WHERE feed = 'login'
), records AS (
    SELECT *, CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
        THEN TRY_CAST(time_text AS TIMESTAMP) END AS event_time
    FROM texts
), judged AS (
    SELECT *, CASE
        WHEN NOT is_object THEN 'bad_json'
        WHEN time_text IS NOT NULL AND event_time IS NULL THEN 'bad_time'
        WHEN length(user_id) > 12 OR length(session_id) > 50 OR length(status) > 20 OR length(ip_address) > 45
            THEN 'too_long'
        ELSE 'loaded' END AS outcome
    FROM records
), stored AS (
    SELECT record_id,
        (SELECT coalesce(max(event_id), 0) FROM login_events) + row_number() OVER (ORDER BY record_id) AS event_id,
        event_time, user_id, session_id, status, ip_address, parameters
    FROM judged
    WHERE outcome = 'loaded'
)
SELECT record_id, outcome, stored.* EXCLUDE (record_id)
FROM judged LEFT JOIN stored USING (record_id)
