, updates AS (
    SELECT DISTINCT order_id, customer_id, order_date, status, region, currency,
           CAST(batch_timestamp || '+00' AS TIMESTAMPTZ) AS ingested_at
    FROM batch_orders
)
SELECT * FROM (SELECT DISTINCT * FROM raw_orders) m WHERE m.order_id NOT IN (SELECT order_id FROM updates)
UNION ALL
SELECT * FROM updates
