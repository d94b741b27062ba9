SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28, 2)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS total_orders,
       coalesce(CAST(sum(total_amount) AS DOUBLE) / nullif(count(*), 0), 0.0) AS avg_order_value,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM filtered_orders
