-- Every buyer's statistics, scored by rank.
WITH net_orders AS (
    SELECT user_id, order_date, coalesce(total, 0) - (
        SELECT coalesce(sum(refund_amount), 0) FROM refund_return_events r
        WHERE r.order_id = o.order_id AND status = 'completed'
    ) AS net
    FROM shop_orders o
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL
), buyers AS (
    SELECT user_id, min(order_date)::DATE AS first_purchase_date, max(order_date)::DATE AS last_purchase_date,
        count(*) AS total_orders, sum(net) AS net_spend
    FROM net_orders
    GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_purchase_date) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY net_spend) - 1) // count(*) OVER ())::INT AS value_score
FROM buyers
