, dates AS (
    SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2026-07-01', INTERVAL 1 MONTH)) AS DATE) AS report_date
),
segments AS (
    SELECT c.customer_id, d.report_date,
           CASE WHEN max(o.order_date) IS NULL THEN 'new'
                WHEN d.report_date - max(o.order_date) <= 90 THEN 'active'
                WHEN d.report_date - max(o.order_date) <= 365 THEN 'returning'
                ELSE 'churned' END AS segment
    FROM (SELECT DISTINCT customer_id FROM raw_customers) c CROSS JOIN dates d
    LEFT JOIN stg_orders o ON o.customer_id = c.customer_id AND o.order_date < d.report_date
    GROUP BY c.customer_id, d.report_date
),
moves AS (
    SELECT report_date, lag(segment) OVER (PARTITION BY customer_id ORDER BY report_date) AS from_segment, segment AS to_segment
    FROM segments
)
SELECT report_date, from_segment, to_segment, count(*) AS customers FROM moves WHERE from_segment IS NOT NULL GROUP BY ALL
