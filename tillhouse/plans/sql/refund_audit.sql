-- Payouts reconciled with orders and the status log.
WITH refunded AS (
    SELECT order_id FROM order_status_events WHERE status = 'refunded' AND order_id IS NOT NULL
), paid AS (
    SELECT order_id, count(event_id) AS payouts, coalesce(sum(refund_amount), 0) AS paid_back
    FROM (FROM refunded UNION SELECT order_id FROM refund_return_events WHERE order_id IS NOT NULL)
    LEFT JOIN refund_return_events USING (order_id)
    GROUP BY ALL
)
SELECT paid.*, total AS order_total, CASE
    WHEN o.order_id IS NULL THEN 'unknown_order'
    WHEN payouts = 0 THEN 'missing_payout'
    WHEN paid.order_id NOT IN (FROM refunded) THEN 'no_refunded_status'
    WHEN payouts > 1 THEN 'several_payouts'
    WHEN paid_back > total THEN 'exceeds_total'
    ELSE 'ok' END AS finding
FROM paid LEFT JOIN shop_orders o USING (order_id)
