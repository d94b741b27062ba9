SELECT b.batch_timestamp,
       CAST(len(b.carts) AS BIGINT) AS orders,
       CAST((SELECT count(*) FROM batch_entries e WHERE e.batch_timestamp = b.batch_timestamp) AS BIGINT) AS line_items,
       CAST(len(b.users) AS BIGINT) AS customers,
       CAST((SELECT count(*) FROM batch_products p WHERE p.batch_timestamp = b.batch_timestamp) AS BIGINT) AS products
FROM batches b
