-- The share of logins that comes from the most active fifth of users.
WITH ranked AS (
    SELECT count(*) AS logins, row_number() OVER (ORDER BY count(*) DESC) <= count(*) OVER () // 5 AS is_power
    FROM login_events
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT count(*) AS users, coalesce(sum(logins), 0)::BIGINT AS total_logins, count(*) FILTER (is_power) AS power_users,
    coalesce(sum(logins) FILTER (is_power), 0)::BIGINT AS power_logins,
    power_logins / nullif(total_logins, 0) AS power_share
FROM ranked
