, rates AS (
SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) * 100.0 / count(*) AS rate FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) * 100.0 / count(*) AS rate FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL) * 100.0 / count(*) AS rate FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) * 100.0 / count(*) AS rate FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) * 100.0 / count(*) AS rate FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'currency' AS column_name, count(*) FILTER (WHERE currency IS NULL) * 100.0 / count(*) AS rate FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) * 100.0 / count(*) AS rate FROM raw_orders
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) * 100.0 / count(*) AS rate FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_name' AS column_name, count(*) FILTER (WHERE customer_name IS NULL) * 100.0 / count(*) AS rate FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) * 100.0 / count(*) AS rate FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) * 100.0 / count(*) AS rate FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'signup_date' AS column_name, count(*) FILTER (WHERE signup_date IS NULL) * 100.0 / count(*) AS rate FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'preferred_language' AS column_name, count(*) FILTER (WHERE preferred_language IS NULL) * 100.0 / count(*) AS rate FROM raw_customers
UNION ALL
SELECT 'raw_products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) * 100.0 / count(*) AS rate FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) * 100.0 / count(*) AS rate FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) * 100.0 / count(*) AS rate FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'subcategory' AS column_name, count(*) FILTER (WHERE subcategory IS NULL) * 100.0 / count(*) AS rate FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'unit_price_cents' AS column_name, count(*) FILTER (WHERE unit_price_cents IS NULL) * 100.0 / count(*) AS rate FROM raw_products
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_item_id' AS column_name, count(*) FILTER (WHERE order_item_id IS NULL) * 100.0 / count(*) AS rate FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) * 100.0 / count(*) AS rate FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) * 100.0 / count(*) AS rate FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) * 100.0 / count(*) AS rate FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'unit_price_cents' AS column_name, count(*) FILTER (WHERE unit_price_cents IS NULL) * 100.0 / count(*) AS rate FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) * 100.0 / count(*) AS rate FROM raw_order_items
)
SELECT table_name, column_name, round(rate, 2) AS null_rate_pct FROM rates WHERE rate > 0
ORDER BY table_name, null_rate_pct DESC
