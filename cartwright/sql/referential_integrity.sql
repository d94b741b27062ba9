, counts AS (
    SELECT 'orders_to_customers' AS "check",
           (SELECT count(*) FROM raw_orders o
            WHERE NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)) AS orphaned
    UNION ALL
    SELECT 'order_items_to_orders',
           (SELECT count(*) FROM raw_order_items i
            WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id))
    UNION ALL
    SELECT 'order_items_to_products',
           (SELECT count(*) FROM raw_order_items i
            WHERE NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = i.product_id))
)
SELECT "check", CAST(orphaned AS BIGINT) AS orphaned, CASE WHEN orphaned = 0 THEN 'OK' ELSE 'ISSUE' END AS status
FROM counts
