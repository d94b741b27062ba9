SELECT region, CAST(count(*) AS BIGINT) AS orders
FROM orders_enriched
WHERE region IS NOT NULL
GROUP BY region
ORDER BY orders DESC, region
