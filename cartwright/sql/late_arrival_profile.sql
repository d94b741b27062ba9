, rows AS (
    SELECT CAST(ingested_at AS DATE) AS ingest_date, order_date,
           CAST(CAST(ingested_at AS DATE) - order_date AS INTEGER) AS lateness
    FROM raw_orders
)
SELECT ingest_date,
       CAST(count(*) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE lateness > 1) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE order_date > ingest_date) AS BIGINT) AS future_rows,
       CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS undated_rows,
       max(lateness) FILTER (WHERE lateness >= 0) AS max_lateness_days
FROM rows
GROUP BY ingest_date
ORDER BY ingest_date
