SELECT customer_segment, CAST(count(*) AS BIGINT) AS count,
       count(*) * 100.0 / sum(count(*)) OVER () AS pct
FROM orders_enriched
WHERE customer_segment IS NOT NULL
GROUP BY customer_segment
