, held AS (
    SELECT DISTINCT order_id, product_id FROM fct_order_items
),
single AS (
    SELECT product_id, count(*) AS orders FROM held GROUP BY product_id
),
pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
    FROM held a JOIN held b USING (order_id) WHERE a.product_id <> b.product_id GROUP BY ALL
)
SELECT p.product_id, p.companion_id,
       CAST(row_number() OVER (PARTITION BY p.product_id ORDER BY orders_together DESC, p.companion_id) AS INTEGER) AS companion_rank,
       orders_together, orders_together / a.orders AS confidence,
       orders_together / a.orders / (b.orders / (SELECT count(DISTINCT order_id) FROM held)) AS lift
FROM pairs p JOIN single a ON a.product_id = p.product_id JOIN single b ON b.product_id = p.companion_id
QUALIFY companion_rank <= 10
