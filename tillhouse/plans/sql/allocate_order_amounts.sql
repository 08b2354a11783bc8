WITH lines AS (
    SELECT *, greatest(coalesce(line_total * 100, 0), 0)::HUGEINT AS cents FROM order_items JOIN shop_orders USING (order_id)
), weighted AS (
    SELECT *, if(sum(cents) OVER (PARTITION BY order_id) = 0, 1, cents) AS weight FROM lines
), placed AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id ORDER BY order_item_id) AS so_far,
           sum(weight) OVER (PARTITION BY order_id) AS whole
    FROM weighted
), shared AS (
    SELECT *, [((a * so_far // whole - a * (so_far - weight) // whole)::BIGINT * 0.01)::DECIMAL(10, 2)
               FOR a IN [coalesce(amount * 100, 0)::HUGEINT FOR amount IN [discount_amount, tax, shipping]]] AS shares
    FROM placed
)
SELECT order_item_id, order_id, product_id, line_total, shares[1] AS discount_share, shares[2] AS tax_share,
       shares[3] AS shipping_share, coalesce(line_total, 0) - shares[1] + shares[2] + shares[3] AS charged_amount
FROM shared
