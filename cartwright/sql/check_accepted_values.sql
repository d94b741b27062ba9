SELECT 'raw_orders' AS table_name, 'status' AS column_name, status AS value, count(*) AS n
FROM raw_orders WHERE status IS NOT NULL AND status NOT IN ('completed', 'pending', 'cancelled', 'refunded')
GROUP BY status
UNION ALL
SELECT 'raw_customers', 'country', country, count(*)
FROM raw_customers WHERE country IS NOT NULL AND country NOT IN ('ES', 'FR', 'DE', 'PT', 'IT')
GROUP BY country
UNION ALL
SELECT 'raw_customers', 'preferred_language', preferred_language, count(*)
FROM raw_customers WHERE preferred_language IS NOT NULL AND preferred_language NOT IN ('es', 'en', 'fr')
GROUP BY preferred_language
UNION ALL
SELECT 'raw_products', 'category', category, count(*)
FROM raw_products WHERE category IS NOT NULL
  AND category NOT IN ('Electronics', 'Clothing', 'Home', 'Sports', 'Books')
GROUP BY category
