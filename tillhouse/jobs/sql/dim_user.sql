-- One row per signup, with login engagement and purchase recency as of 2026-01-05.
SELECT user_id, event_time::DATE AS signup_date,
    seen.earliest AS first_login_date,
    date_diff('day', signup_date, seen.earliest)::INT AS days_to_first_login,
    seen.latest AS last_login_date,
    date_diff('day', seen.latest, DATE '2026-01-05')::INT AS days_since_last_login,
    if(seen.attempts > 0, seen.dated, NULL) AS total_logins,
    if(seen.attempts > 0, seen.day_count, NULL) AS login_days,
    signup_method, country, state, city,
    bought.order_count > 0 AS has_purchased,
    bought.earliest AS first_purchase_date,
    date_diff('day', seen.earliest, bought.earliest)::INT AS days_to_first_purchase,
    bought.latest AS last_purchase_date,
    date_diff('day', bought.latest, DATE '2026-01-05')::INT AS days_since_last_purchase
FROM signup_events s,
LATERAL (
    SELECT count(*) AS attempts, count(l.event_time) AS dated, count(DISTINCT l.event_time::DATE) AS day_count,
        min(l.event_time)::DATE AS earliest, max(l.event_time)::DATE AS latest
    FROM login_events l WHERE l.user_id = s.user_id
) seen,
LATERAL (
    SELECT count(*) AS order_count, min(order_date)::DATE AS earliest, max(order_date)::DATE AS latest
    FROM shop_orders o WHERE o.user_id = s.user_id
) bought
