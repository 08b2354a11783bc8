-- Each inbound record once, with its destination.
SELECT DISTINCT record_id, CASE
    WHEN feed IS NULL OR feed NOT IN ('login', 'signup', 'session', 'status', 'product') THEN 'unknown_feed'
    WHEN TRY(json_type(body)) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    ELSE feed END AS destination, received_at, body
FROM inbound_records
