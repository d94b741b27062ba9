, updates AS (
    SELECT product_id, product_name, category, subcategory, unit_price_cents
    FROM batch_products
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY batch_timestamp DESC) = 1
)
SELECT * FROM (SELECT DISTINCT * FROM raw_products) m
WHERE m.product_id IS NULL OR m.product_id NOT IN (SELECT product_id FROM updates)
UNION ALL
SELECT * FROM updates
