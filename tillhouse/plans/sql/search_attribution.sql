-- Views, cart adds and purchases credited to the last search before them.
WITH credited AS (
    SELECT event_type, last_value(if(event_type = 'search', event_id, NULL) IGNORE NULLS)
        OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS search_id
    FROM session_events
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT trim(lower(TRY(parameters ->> '$.search_query')), ' ') AS search_term,
    count(DISTINCT search_id) AS searches, count(DISTINCT session_id) AS sessions,
    count(*) FILTER (credited.event_type = 'product_view') AS views,
    count(*) FILTER (credited.event_type = 'add_to_cart') AS cart_adds,
    count(*) FILTER (credited.event_type = 'purchase') AS purchases
FROM credited JOIN session_events ON event_id = search_id
GROUP BY ALL
