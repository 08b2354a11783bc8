-- Events, distinct users and date range of the login history.
SELECT count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
    min(event_time::DATE) AS first_date, max(event_time::DATE) AS last_date
FROM login_events
