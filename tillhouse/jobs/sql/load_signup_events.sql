-- The outcome of each record of the signup feed, and the main values that it is stored with.
WITH texts AS (
    SELECT DISTINCT record_id, coalesce(TRY(json_type(body)) = 'OBJECT', false) AS is_object,
        TRY(body ->> '$.user_id') AS user_id,
        TRY(body ->> '$.event_time') AS time_text,
        TRY(body ->> '$.email') AS email,
        TRY(body ->> '$.first_name') AS first_name,
        TRY(body ->> '$.last_name') AS last_name,
        TRY(body ->> '$.address') AS address,
        TRY(body ->> '$.city') AS city,
        TRY(body ->> '$.state') AS state,
        TRY(body ->> '$.postal_code') AS postal_code,
        TRY(body ->> '$.country') AS country,
        TRY(body ->> '$.signup_method') AS signup_method
    FROM inbound_records
    WHERE feed = 'signup'
), records AS (
    SELECT *, CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
        THEN TRY_CAST(time_text AS TIMESTAMP) END AS event_time
    FROM texts
), checked AS (
    SELECT *, CASE
        WHEN NOT is_object THEN 'bad_json'
        WHEN time_text IS NOT NULL AND event_time IS NULL THEN 'bad_time'
        WHEN length(user_id) > 12 OR length(country) > 10 OR length(postal_code) > 20
            OR greatest(length(first_name), length(last_name), length(state), length(signup_method)) > 50
            OR greatest(length(email), length(city)) > 100 OR length(address) > 200 THEN 'too_long'
        WHEN EXISTS (FROM signup_events s WHERE s.user_id = records.user_id) THEN 'known_user'
        WHEN NOT EXISTS (FROM login_events l WHERE l.user_id = records.user_id) THEN 'no_login' END AS fault
    FROM records
), judged AS (
    SELECT *, coalesce(fault, if(record_id > min(record_id) OVER (PARTITION BY user_id, fault), 'duplicate', 'loaded'))
        AS outcome
    FROM checked
), stored AS (
    SELECT record_id,
        (SELECT coalesce(max(signup_id), 0) FROM signup_events)
            + row_number() OVER (ORDER BY first_login NULLS LAST, user_id) AS signup_id,
        user_id, event_time, email, signup_method
    FROM judged JOIN (SELECT user_id, min(event_time) AS first_login FROM login_events GROUP BY ALL) USING (user_id)
    WHERE outcome = 'loaded'
)
SELECT record_id, outcome, stored.* EXCLUDE (record_id)
FROM judged LEFT JOIN stored USING (record_id)
