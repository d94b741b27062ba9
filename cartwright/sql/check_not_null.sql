SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_date' AS column_name, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'region' AS column_name, CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'currency' AS column_name, CAST(count(*) FILTER (WHERE currency IS NULL) AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_name' AS column_name, CAST(count(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS failures FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'email' AS column_name, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS failures FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'country' AS column_name, CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS failures FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'signup_date' AS column_name, CAST(count(*) FILTER (WHERE signup_date IS NULL) AS BIGINT) AS failures FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'preferred_language' AS column_name, CAST(count(*) FILTER (WHERE preferred_language IS NULL) AS BIGINT) AS failures FROM raw_customers
UNION ALL
SELECT 'raw_products' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_name' AS column_name, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS failures FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'category' AS column_name, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS failures FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'subcategory' AS column_name, CAST(count(*) FILTER (WHERE subcategory IS NULL) AS BIGINT) AS failures FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'unit_price_cents' AS column_name, CAST(count(*) FILTER (WHERE unit_price_cents IS NULL) AS BIGINT) AS failures FROM raw_products
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_item_id' AS column_name, CAST(count(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) AS failures FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS failures FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'unit_price_cents' AS column_name, CAST(count(*) FILTER (WHERE unit_price_cents IS NULL) AS BIGINT) AS failures FROM raw_order_items
