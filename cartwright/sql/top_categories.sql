, top_ten AS (
    SELECT category, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue
    FROM orders_enriched
    WHERE category IS NOT NULL
    GROUP BY category
    ORDER BY revenue DESC NULLS LAST, category
    LIMIT 10
)
SELECT * FROM top_ten ORDER BY revenue NULLS FIRST, category DESC
