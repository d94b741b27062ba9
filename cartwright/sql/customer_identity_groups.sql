, seen AS (
    SELECT customer_id, lower(trim(email, ' ')) AS email FROM raw_customers
    UNION
    SELECT customer_id, lower(trim(email, ' ')) FROM customer_extracts
    UNION
    SELECT u.id, lower(trim(u.email, ' ')) FROM batch_users
),
links AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
    FROM seen a JOIN seen b USING (email) WHERE a.email <> '' AND a.customer_id <> b.customer_id
),
reached AS (
    WITH RECURSIVE walk AS (
        SELECT DISTINCT customer_id, customer_id AS other FROM seen WHERE customer_id IS NOT NULL
        UNION
        SELECT w.customer_id, l.b FROM walk w JOIN links l ON l.a = w.other
    )
    SELECT * FROM walk
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
