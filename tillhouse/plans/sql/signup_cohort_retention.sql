-- Weekly signup cohorts, followed through the week of 2025-12-29.
WITH members AS (
    SELECT user_id, date_trunc('week', min(event_time))::DATE AS cohort_week
    FROM signup_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), member_weeks AS (
    SELECT *, unnest(generate_series(cohort_week, DATE '2025-12-29', INTERVAL 7 DAY))::DATE AS monday FROM members
), visits AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS monday FROM login_events WHERE status = 'success'
), purchases AS (
    SELECT DISTINCT user_id, date_trunc('week', order_date)::DATE AS monday FROM shop_orders
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_number, count(*) AS cohort_users,
    count(visits.user_id) AS active_users, count(purchases.user_id) AS buyers, active_users / cohort_users AS retention
FROM member_weeks LEFT JOIN visits USING (user_id, monday) LEFT JOIN purchases USING (user_id, monday)
GROUP BY cohort_week, week_number
