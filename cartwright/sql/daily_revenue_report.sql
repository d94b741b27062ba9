SELECT order_date AS report_date, region, product_category, order_year, order_month,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_items_sold,
       CAST(coalesce(sum(CASE WHEN is_revenue_recognized THEN line_total ELSE 0 END), 0) AS DECIMAL(28, 2))
           AS total_revenue,
       CAST(sum(line_total) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM fct_order_items
GROUP BY order_date, region, product_category, order_year, order_month
ORDER BY report_date DESC, region, product_category
