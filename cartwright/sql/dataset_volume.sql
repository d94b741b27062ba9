SELECT 'Orders' AS dataset, CAST(count(*) AS BIGINT) AS rows, 7 AS columns FROM raw_orders
UNION ALL SELECT 'Customers', count(*), 6 FROM raw_customers
UNION ALL SELECT 'Products', count(*), 5 FROM raw_products
UNION ALL SELECT 'Order Items', count(*), 6 FROM raw_order_items
