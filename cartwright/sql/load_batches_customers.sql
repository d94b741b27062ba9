, updates AS (
    SELECT customer_id, customer_name, email, country, signup_date, preferred_language
    FROM batch_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_timestamp DESC, user_pos DESC) = 1
)
SELECT * FROM (SELECT DISTINCT * FROM raw_customers) m
WHERE m.customer_id IS NULL OR m.customer_id NOT IN (SELECT customer_id FROM updates)
UNION ALL
SELECT * FROM updates
