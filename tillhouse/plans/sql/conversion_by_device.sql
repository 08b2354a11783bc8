-- Sessions that browsed, carted and ordered, by the device and method of their first login.
WITH opened AS (
    SELECT * FROM login_events
    WHERE status = 'success' AND session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_id) = 1
), followed AS (
    SELECT TRY(parameters ->> '$.device_type') AS device_type, TRY(parameters ->> '$.login_method') AS login_method,
        session_id IN (SELECT session_id FROM session_events) AS has_browsed,
        session_id IN (SELECT session_id FROM session_events WHERE event_type = 'add_to_cart') AS has_carted,
        session_id IN (SELECT session_id FROM shop_orders) AS has_ordered,
        (SELECT sum(total) FROM shop_orders o WHERE o.session_id = opened.session_id) AS spent
    FROM opened
)
SELECT device_type, login_method, count(*) AS sessions, count(*) FILTER (has_browsed) AS browsed,
    count(*) FILTER (has_carted) AS carted, count(*) FILTER (has_ordered) AS ordered,
    coalesce(sum(spent), 0) AS revenue, ordered / sessions AS conversion_rate
FROM followed
GROUP BY device_type, login_method
