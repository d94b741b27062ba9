SELECT min(order_date) AS min_date, max(order_date) AS max_date,
       coalesce(list_sort(array_agg(DISTINCT region) FILTER (WHERE region IS NOT NULL)), []) AS regions
FROM orders_enriched
