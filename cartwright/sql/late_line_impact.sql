, deliveries AS (
    SELECT DISTINCT i.*, CAST(i.ingested_at AS DATE) AS load_date FROM raw_order_items i
),
load_days AS (
    SELECT DISTINCT load_date FROM deliveries
),
valued AS (
    SELECT d.order_item_id, d.ingested_at, d.load_date, o.order_date,
           CAST(d.quantity * CAST(d.unit_price_cents AS DECIMAL(18, 2)) / 100 AS DECIMAL(28, 2)) AS line_total
    FROM deliveries d JOIN stg_orders o USING (order_id) JOIN stg_products p USING (product_id)
    WHERE o.status = 'completed' AND o.order_date IS NOT NULL
),
lasting AS (
    SELECT order_item_id, ingested_at, load_date AS valid_from,
           lead(load_date) OVER (PARTITION BY order_item_id ORDER BY ingested_at) AS valid_to
    FROM deliveries
),
changes AS (
    SELECT l.valid_from AS load_date, v.order_date, v.line_total AS change
    FROM lasting l JOIN valued v USING (order_item_id, ingested_at)
    WHERE l.valid_to IS NULL OR l.valid_to > l.valid_from
    UNION ALL
    SELECT l.valid_to, v.order_date, -v.line_total
    FROM lasting l JOIN valued v USING (order_item_id, ingested_at)
    WHERE l.valid_to > l.valid_from
),
restated AS (
    SELECT load_date, order_date, sum(change) AS change FROM changes
    WHERE load_date - order_date > 1 GROUP BY ALL HAVING sum(change) <> 0
)
SELECT load_date, CAST(coalesce(sum(change), 0) AS DECIMAL(28, 2)) AS added_revenue,
       count(order_date) AS restated_days, CAST(max(load_date - order_date) AS INTEGER) AS max_age_days
FROM load_days LEFT JOIN restated USING (load_date) GROUP BY load_date
