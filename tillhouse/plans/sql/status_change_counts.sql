-- The status changes of each kind per day.
SELECT event_time::DATE AS status_date,
    count(*) FILTER (status = 'placed') AS placed_count,
    count(*) FILTER (status = 'processing') AS processing_count,
    count(*) FILTER (status = 'shipped') AS shipped_count,
    count(*) FILTER (status = 'delivered') AS delivered_count,
    count(*) FILTER (status = 'cancelled') AS cancelled_count,
    count(*) FILTER (status = 'returned') AS returned_count,
    count(*) FILTER (status = 'refunded') AS refunded_count,
    count(*) FILTER (status = 'final') AS final_count,
    placed_count + processing_count + shipped_count + delivered_count
        + cancelled_count + returned_count + refunded_count + final_count AS total_changes
FROM order_status_events
WHERE event_time IS NOT NULL
GROUP BY status_date
