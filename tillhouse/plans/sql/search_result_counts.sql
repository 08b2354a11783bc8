-- Each search compared with every product name.
WITH searches AS (
    SELECT event_id, TRY(parameters ->> '$.search_query') AS search_query
    FROM session_events
    WHERE event_type = 'search'
)
SELECT *, (SELECT count(*) FROM products WHERE contains(lower(product_name), lower(search_query))) AS results_count
FROM searches
