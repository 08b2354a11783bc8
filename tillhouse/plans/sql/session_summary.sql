-- One row per session; reviews count as events but not towards the duration.
SELECT session_id, min(user_id) AS user_id,
    min(event_time) FILTER (event_type IS DISTINCT FROM 'review_submit') AS started_at,
    max(event_time) FILTER (event_type IS DISTINCT FROM 'review_submit') AS ended_at,
    date_diff('microsecond', started_at, ended_at) / 1e6 AS duration_seconds,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'product_view') AS product_views,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
    count(*) FILTER (event_type = 'purchase') > 0 AS purchased,
    CASE WHEN event_count <= 5 THEN 'short' WHEN event_count <= 15 THEN 'medium' ELSE 'long' END AS length_band
FROM session_events
WHERE session_id IS NOT NULL
GROUP BY session_id
