-- The pricing rules that each order breaks.
WITH sums AS (
    SELECT o.*, coalesce(sum(line_total), 0) AS stored,
        coalesce(sum(unit_price::DECIMAL(22, 2) * quantity), 0) AS priced
    FROM shop_orders o LEFT JOIN order_items USING (order_id)
    GROUP BY ALL
), checks(order_id, check_name, found_amount, expected_amount) AS (
    SELECT order_id, 'lines', stored, priced FROM sums
    UNION ALL SELECT order_id, 'subtotal', subtotal, stored FROM sums
    UNION ALL SELECT order_id, 'tax', tax, round(0.08 * (subtotal - discount_amount), 2) FROM sums
    UNION ALL SELECT order_id, 'total', total, subtotal - discount_amount + tax + shipping FROM sums
)
SELECT * FROM checks
WHERE found_amount IS NULL OR expected_amount IS NULL OR found_amount <> expected_amount
