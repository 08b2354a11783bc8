-- The hundred newest status events.
SELECT row_number() OVER (ORDER BY event_time DESC NULLS LAST, status_event_id DESC)::INT AS recency_rank,
    status_event_id, order_id, status, event_time
FROM order_status_events
QUALIFY recency_rank <= 100
