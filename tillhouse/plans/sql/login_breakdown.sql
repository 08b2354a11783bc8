-- Attempts, failures and failure reasons by device, operating system and method.
WITH attempts AS (
    SELECT TRY(parameters ->> '$.device_type') AS device_type, TRY(parameters ->> '$.os') AS operating_system,
        TRY(parameters ->> '$.login_method') AS login_method, TRY(parameters ->> '$.failure_reason') AS reason,
        status = 'failed' AS failed
    FROM login_events
)
SELECT device_type, operating_system, login_method, count(*) AS attempts, count(*) FILTER (failed) AS failures,
    failures / count(*) AS failure_rate,
    count(*) FILTER (failed AND reason = 'invalid_password') AS invalid_password,
    count(*) FILTER (failed AND reason = 'account_locked') AS account_locked,
    count(*) FILTER (failed AND reason = 'invalid_username') AS invalid_username,
    count(*) FILTER (failed AND reason = 'expired_credentials') AS expired_credentials,
    count(*) FILTER (failed AND reason = 'network_error') AS network_error,
    failures - invalid_password - account_locked - invalid_username - expired_credentials - network_error
        AS other_reason
FROM attempts
GROUP BY device_type, operating_system, login_method
