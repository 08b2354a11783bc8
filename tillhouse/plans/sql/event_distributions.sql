-- Events per log and kind, ranked by size.
WITH kinds AS (
    SELECT 'session_events' AS source_table, event_type AS event_kind FROM session_events
    UNION ALL SELECT 'order_status_events', status FROM order_status_events
    UNION ALL SELECT 'refund_return_events', event_type FROM refund_return_events
)
SELECT source_table, event_kind, count(*) AS events,
    row_number() OVER (PARTITION BY source_table ORDER BY count(*) DESC, event_kind NULLS LAST)::INT AS size_rank
FROM kinds
GROUP BY source_table, event_kind
