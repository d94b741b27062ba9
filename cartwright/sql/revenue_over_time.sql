SELECT strftime(order_date, '%Y-%m') AS month, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue
FROM orders_enriched
WHERE order_date IS NOT NULL
GROUP BY 1
ORDER BY 1
