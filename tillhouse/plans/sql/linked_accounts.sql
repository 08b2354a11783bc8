-- Groups of accounts, found by passing the smallest user id along shared devices until nothing changes.
WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, lower(TRY(parameters ->> '$.mac_address')) AS device
    FROM login_events
    WHERE user_id IS NOT NULL AND device NOT IN ('', '02:00:00:00:00:00')
), reached(user_id, label) AS (
    SELECT DISTINCT user_id, user_id FROM login_events WHERE user_id IS NOT NULL
    UNION
    SELECT user_id, label
    FROM uses
    JOIN (SELECT device, min(label) AS label FROM reached JOIN uses USING (user_id) GROUP BY ALL) USING (device)
)
SELECT user_id, min(label) AS group_id, count(*) OVER (PARTITION BY min(label)) AS group_size
FROM reached
GROUP BY user_id
