, months AS (
    SELECT DISTINCT customer_id, order_year * 12 + order_month - 1 AS month_index
    FROM fct_orders
    WHERE is_completed AND customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(month_index) AS cohort_index FROM months GROUP BY customer_id
), active AS (
    SELECT c.cohort_index, m.month_index - c.cohort_index AS months_since_first, count(*) AS active_customers
    FROM months m JOIN cohorts c USING (customer_id)
    GROUP BY ALL
)
SELECT printf('%04d-%02d', CAST(floor(cohort_index / 12) AS INTEGER), CAST(cohort_index % 12 + 1 AS INTEGER)) AS cohort_month,
       CAST(months_since_first AS INTEGER) AS months_since_first,
       CAST(active_customers AS BIGINT) AS active_customers,
       CAST(max(CASE WHEN months_since_first = 0 THEN active_customers END) OVER (PARTITION BY cohort_index) AS BIGINT)
           AS cohort_customers,
       active_customers * 100.0
           / max(CASE WHEN months_since_first = 0 THEN active_customers END) OVER (PARTITION BY cohort_index)
           AS retention_pct
FROM active
