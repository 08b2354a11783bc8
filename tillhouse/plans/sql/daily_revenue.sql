-- Orders, revenue, refunds and running net revenue for every day.
WITH sales AS (
    SELECT order_date::DATE AS revenue_date, count(*) AS placed, count(DISTINCT user_id) AS people,
        sum(discount_amount) AS granted, sum(total) AS taken
    FROM shop_orders GROUP BY ALL
), payouts AS (
    SELECT event_date::DATE AS revenue_date, sum(refund_amount) AS paid
    FROM refund_return_events WHERE status = 'completed' GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(min(revenue_date), max(revenue_date), INTERVAL 1 DAY))::DATE AS revenue_date
    FROM (SELECT revenue_date FROM sales UNION SELECT revenue_date FROM payouts)
)
SELECT revenue_date, coalesce(placed, 0) AS order_count, coalesce(people, 0) AS buyers,
    coalesce(granted, 0) AS discounts, coalesce(taken, 0) AS revenue, coalesce(paid, 0) AS refunds,
    revenue - refunds AS net_revenue, sum(net_revenue) OVER (ORDER BY revenue_date) AS running_net
FROM days LEFT JOIN sales USING (revenue_date) LEFT JOIN payouts USING (revenue_date)
