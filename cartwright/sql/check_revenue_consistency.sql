, computed AS (
    SELECT order_id, CAST(sum(line_total) AS DECIMAL(28, 2)) AS computed_total
    FROM fct_order_items GROUP BY order_id
)
SELECT o.order_id, o.total_amount AS reported_total, c.computed_total,
       CAST(abs(o.total_amount - c.computed_total) AS DECIMAL(29, 2)) AS difference
FROM fct_orders o JOIN computed c ON c.order_id = o.order_id
WHERE abs(o.total_amount - c.computed_total) > 0.01
