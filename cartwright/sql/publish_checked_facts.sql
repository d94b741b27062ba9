, computed AS (
    SELECT order_id, sum(line_total) AS total, bool_or(quantity <= 0) AS odd_quantity FROM fct_order_items GROUP BY order_id
),
judged AS (
    SELECT o.order_id, list_sort(list_filter([
        CASE WHEN o.customer_id IS NULL THEN 'not_null_customer_id' END,
        CASE WHEN o.order_date IS NULL THEN 'not_null_order_date' END,
        CASE WHEN o.region IS NULL THEN 'not_null_region' END,
        CASE WHEN o.currency IS NULL THEN 'not_null_currency' END,
        CASE WHEN o.customer_id NOT IN (SELECT customer_id FROM raw_customers) THEN 'relationships_customer_id' END,
        CASE WHEN o.status NOT IN ('completed', 'pending', 'cancelled', 'refunded') THEN 'accepted_values_status' END,
        CASE WHEN o.total_amount < 0 THEN 'amount_range' END,
        CASE WHEN o.order_date > DATE '2026-07-01' OR o.order_date < DATE '2020-01-01' THEN 'order_dates_valid' END,
        CASE WHEN c.odd_quantity THEN 'positive_quantities' END,
        CASE WHEN abs(o.total_amount - c.total) > 0.01 THEN 'revenue_consistency' END
    ], lambda x: x IS NOT NULL)) AS failed_checks
    FROM fct_orders o LEFT JOIN computed c USING (order_id)
)
SELECT * FROM judged WHERE len(failed_checks) > 0
