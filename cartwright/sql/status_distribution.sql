SELECT status, CAST(count(*) AS BIGINT) AS count,
       count(*) * 100.0 / sum(count(*)) OVER () AS pct
FROM orders_enriched
WHERE status IS NOT NULL
GROUP BY status
