-- Every day of the calendar dimension with its orders and revenue.
WITH days AS (
    SELECT unnest(range(DATE '2025-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE AS d
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS date,
    year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month, day(d)::INT AS day_of_month,
    dayofweek(d)::INT AS day_of_week, dayofyear(d)::INT AS day_of_year, weekofyear(d)::INT AS week_of_year,
    rpad(dayname(d), 9, ' ') AS day_name, rpad(monthname(d), 9, ' ') AS month_name, isodow(d) > 5 AS is_weekend,
    count(order_id) AS order_count, coalesce(sum(total), 0) AS revenue
FROM days LEFT JOIN shop_orders ON order_date::DATE = d
GROUP BY d
