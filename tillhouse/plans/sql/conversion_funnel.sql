-- The sessions that reach each stage.
WITH stages(stage_number, stage) AS (
    VALUES (1, 'product_view'), (2, 'add_to_cart'), (3, 'checkout_start'), (4, 'purchase'), (5, 'review_submit')
), reached AS (
    SELECT stage_number, stage, count(DISTINCT session_id) AS sessions
    FROM stages LEFT JOIN session_events ON event_type = stage
    GROUP BY ALL
)
SELECT *, sessions / nullif((SELECT count(DISTINCT session_id) FROM session_events), 0) AS share_of_all,
    sessions / nullif(lag(sessions) OVER (ORDER BY stage_number), 0) AS share_of_previous
FROM reached
