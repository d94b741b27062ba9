SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS n
FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_customers', 'customer_id', CAST(customer_id AS VARCHAR), count(*)
FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_customers', 'email', email, count(*)
FROM raw_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'raw_products', 'product_id', CAST(product_id AS VARCHAR), count(*)
FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_order_items', 'order_item_id', CAST(order_item_id AS VARCHAR), count(*)
FROM raw_order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
