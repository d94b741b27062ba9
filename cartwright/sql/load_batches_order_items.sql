, updates AS (
    SELECT order_item_id, order_id, product_id, quantity, unit_price_cents,
           CAST(batch_timestamp || '+00' AS TIMESTAMPTZ) AS ingested_at
    FROM batch_items
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY batch_timestamp DESC) = 1
)
SELECT * FROM (SELECT DISTINCT * FROM raw_order_items) m WHERE m.order_item_id NOT IN (SELECT order_item_id FROM updates)
UNION ALL
SELECT * FROM updates
