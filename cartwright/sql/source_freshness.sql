, newest AS (SELECT CAST(max(order_date) AS TIMESTAMP) AS newest FROM raw_orders)
SELECT newest,
       (epoch(TIMESTAMP '2026-07-01 00:00:00') - epoch(newest)) / 3600.0 AS age_hours,
       CASE WHEN newest IS NULL THEN 'error'
            WHEN (epoch(TIMESTAMP '2026-07-01 00:00:00') - epoch(newest)) / 3600.0 > 48 THEN 'error'
            WHEN (epoch(TIMESTAMP '2026-07-01 00:00:00') - epoch(newest)) / 3600.0 > 24 THEN 'warn'
            ELSE 'pass' END AS status
FROM newest
