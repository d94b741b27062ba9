-- Staging, intermediate, fact and dimension models over the raw tables.
-- Reporting date: 2026-07-01.
WITH
current_orders AS (
    SELECT * FROM raw_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
stg_orders AS (
    SELECT order_id, customer_id, order_date,
           lower(trim(status, ' ')) AS status,
           trim(region, ' ') AS region,
           upper(trim(currency, ' ')) AS currency,
           CAST(year(order_date) AS INTEGER) AS order_year,
           CAST(month(order_date) AS INTEGER) AS order_month
    FROM current_orders
    WHERE lower(trim(status, ' ')) NOT IN ('test', 'sample')
),
stg_customers AS (
    SELECT customer_id,
           trim(customer_name, ' ') AS customer_name,
           lower(trim(email, ' ')) AS email,
           upper(trim(country, ' ')) AS country,
           signup_date,
           lower(trim(preferred_language, ' ')) AS preferred_language,
           CAST(DATE '2026-07-01' - signup_date AS INTEGER) AS account_age_days
    FROM (SELECT DISTINCT customer_id, customer_name, email, country, signup_date, preferred_language
          FROM raw_customers)
),
stg_products AS (
    SELECT product_id,
           trim(product_name, ' ') AS product_name,
           trim(category, ' ') AS category,
           trim(subcategory, ' ') AS subcategory,
           unit_price_cents,
           CAST(CAST(unit_price_cents AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) AS unit_price,
           CASE WHEN unit_price_cents < 1500 THEN 'budget'
                WHEN unit_price_cents < 15000 THEN 'standard'
                ELSE 'premium' END AS price_tier
    FROM (SELECT DISTINCT product_id, product_name, category, subcategory, unit_price_cents FROM raw_products)
),
stg_order_items AS (
    SELECT order_item_id, order_id, product_id, quantity, unit_price_cents,
           CAST(CAST(unit_price_cents AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) AS unit_price,
           CAST(CAST(CAST(quantity AS BIGINT) * unit_price_cents AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) AS line_total
    FROM raw_order_items
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingested_at DESC) = 1
),
order_totals AS (
    SELECT order_id,
           CAST(sum(line_total) AS DECIMAL(18, 2)) AS total_amount,
           CAST(sum(quantity) AS BIGINT) AS item_count,
           CAST(count(*) AS BIGINT) AS line_item_count
    FROM stg_order_items
    WHERE order_id IS NOT NULL
    GROUP BY order_id
),
order_items_enriched AS (
    SELECT i.order_item_id, i.order_id, i.quantity, i.unit_price_cents, i.unit_price, i.line_total,
           o.customer_id, o.order_date, o.order_year, o.order_month, o.status AS order_status,
           o.region, o.currency,
           p.product_id, p.product_name, p.category AS product_category,
           p.subcategory AS product_subcategory, p.price_tier AS product_price_tier,
           p.unit_price AS current_catalog_price
    FROM stg_order_items i
    JOIN stg_orders o ON i.order_id = o.order_id
    JOIN stg_products p ON i.product_id = p.product_id
),
fct_orders AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.order_year, o.order_month, o.region, o.status,
           o.currency,
           coalesce(t.total_amount, CAST(0 AS DECIMAL(18, 2))) AS total_amount,
           coalesce(t.item_count, 0) AS item_count,
           coalesce(t.line_item_count, 0) AS line_item_count,
           coalesce(o.status = 'completed', false) AS is_completed
    FROM stg_orders o
    LEFT JOIN order_totals t ON o.order_id = t.order_id
),
fct_order_items AS (
    SELECT order_item_id, order_id, customer_id, product_id, product_name, product_category,
           product_subcategory, product_price_tier, quantity, unit_price_cents, unit_price,
           line_total, order_date, order_year, order_month, order_status, region, currency,
           coalesce(order_status = 'completed', false) AS is_revenue_recognized
    FROM order_items_enriched
),
customer_orders_summary AS (
    SELECT o.customer_id,
           CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
           CAST(sum(t.total_amount) AS DECIMAL(28, 2)) AS total_revenue,
           CAST(sum(t.total_amount) AS DOUBLE) / nullif(count(t.total_amount), 0) AS avg_order_value,
           min(o.order_date) AS first_order_date,
           max(o.order_date) AS last_order_date,
           CAST(DATE '2026-07-01' - max(o.order_date) AS INTEGER) AS days_since_last_order,
           CAST(count(DISTINCT CASE WHEN o.status = 'completed' THEN o.order_id END) AS BIGINT) AS completed_orders,
           CAST(count(DISTINCT CASE WHEN o.status IN ('cancelled', 'refunded') THEN o.order_id END) AS BIGINT)
               AS failed_orders
    FROM stg_orders o
    LEFT JOIN order_totals t ON o.order_id = t.order_id
    GROUP BY o.customer_id
),
product_activity AS (
    SELECT product_id,
           CAST(count(*) AS BIGINT) AS times_ordered,
           CAST(sum(quantity) AS BIGINT) AS total_units_sold,
           max(order_date) AS last_order_date
    FROM order_items_enriched
    GROUP BY product_id
),
dim_customers AS (
    SELECT c.customer_id, c.customer_name, c.email, c.country, c.signup_date, c.preferred_language,
           c.account_age_days,
           coalesce(s.total_orders, 0) AS total_orders,
           coalesce(s.total_revenue, CAST(0 AS DECIMAL(28, 2))) AS total_revenue,
           coalesce(s.avg_order_value, 0.0) AS avg_order_value,
           s.first_order_date, s.last_order_date,
           coalesce(s.days_since_last_order, 9999) AS days_since_last_order,
           coalesce(s.completed_orders, 0) AS completed_orders,
           coalesce(s.failed_orders, 0) AS failed_orders,
           CASE WHEN s.total_orders IS NULL THEN 'new'
                WHEN s.days_since_last_order <= 90 THEN 'active'
                WHEN s.days_since_last_order <= 365 THEN 'returning'
                WHEN s.days_since_last_order > 365 THEN 'churned'
                ELSE 'unknown' END AS customer_segment,
           CASE WHEN s.total_revenue IS NULL OR s.total_revenue = 0 THEN 'no_orders'
                WHEN s.total_revenue < 100 THEN 'bronze'
                WHEN s.total_revenue < 500 THEN 'silver'
                WHEN s.total_revenue < 2000 THEN 'gold'
                ELSE 'platinum' END AS lifetime_value_tier
    FROM stg_customers c
    LEFT JOIN customer_orders_summary s ON c.customer_id = s.customer_id
),
dim_products AS (
    SELECT p.product_id, p.product_name, p.category, p.subcategory, p.price_tier, p.unit_price_cents,
           p.unit_price,
           coalesce(a.times_ordered, 0) AS times_ordered,
           coalesce(a.total_units_sold, 0) AS total_units_sold,
           a.last_order_date,
           a.product_id IS NOT NULL AS is_active
    FROM stg_products p
    LEFT JOIN product_activity a ON p.product_id = a.product_id
),
monthly_region_revenue AS (
    SELECT region, order_year, order_month,
           CAST(sum(line_total) AS DECIMAL(28, 2)) AS monthly_revenue,
           CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
           CAST(sum(quantity) AS BIGINT) AS total_items,
           CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
    FROM fct_order_items
    WHERE order_status = 'completed'
    GROUP BY region, order_year, order_month
),
region_mom_growth AS (
    SELECT region, order_year, order_month, monthly_revenue, prev_month_revenue,
           CASE WHEN prev_month_revenue > 0 THEN
               CAST(CAST(sign(n) * (abs(n) // p + CASE WHEN 2 * (abs(n) % p) >= p THEN 1 ELSE 0 END)
                         AS DECIMAL(36, 0)) * 0.01 AS DECIMAL(38, 2))
           END AS mom_growth_pct
    FROM (
        SELECT *,
               (CAST(monthly_revenue * 100 AS HUGEINT) - CAST(prev_month_revenue * 100 AS HUGEINT)) * 10000 AS n,
               CAST(prev_month_revenue * 100 AS HUGEINT) AS p
        FROM (
            SELECT *, lag(monthly_revenue) OVER (
                       PARTITION BY region, order_year IS NULL ORDER BY order_year, order_month) AS prev_month_revenue
            FROM monthly_region_revenue
        )
    )
),
region_monthly_rank AS (
    SELECT region, order_year, order_month, monthly_revenue,
           CAST(dense_rank() OVER (PARTITION BY order_year, order_month
                                   ORDER BY monthly_revenue DESC NULLS FIRST) AS INTEGER) AS region_revenue_rank
    FROM monthly_region_revenue
),
category_revenue AS (
    SELECT order_id, product_category, sum(line_total) AS revenue
    FROM fct_order_items
    GROUP BY order_id, product_category
),
main_category AS (
    SELECT order_id, product_category AS category
    FROM category_revenue
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revenue DESC NULLS LAST, product_category ASC NULLS LAST) = 1
),
customer_segments AS (
    SELECT DISTINCT customer_id, customer_segment FROM dim_customers
),
orders_enriched AS (
    SELECT f.order_id, f.order_date, f.region, f.status, m.category, f.customer_id, f.total_amount,
           s.customer_segment
    FROM fct_orders f
    LEFT JOIN main_category m ON m.order_id = f.order_id
    LEFT JOIN customer_segments s ON s.customer_id = f.customer_id
),
filtered_orders AS (
    SELECT * FROM orders_enriched
    WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
      AND region IN ('Valdemora', 'Costa Serena', 'Bahía Dorada')
),
batches AS (
    SELECT * FROM api_batches
    QUALIFY row_number() OVER (PARTITION BY batch_timestamp ORDER BY batch_timestamp) = 1
),
batch_users AS (
    SELECT batch_timestamp, generate_subscripts(users, 1) - 1 AS user_pos, unnest(users) AS u FROM batches
),
batch_carts AS (
    SELECT batch_timestamp, generate_subscripts(carts, 1) - 1 AS cart_pos, unnest(carts) AS c FROM batches
),
batch_entries AS (
    SELECT batch_timestamp, cart_pos, generate_subscripts(c.products, 1) - 1 AS item_pos,
           unnest(c.products) AS p
    FROM batch_carts
),
batch_customers AS (
    SELECT batch_timestamp, user_pos, u.id AS customer_id,
           CASE WHEN u.firstName IS NULL AND u.lastName IS NULL THEN NULL
                ELSE concat_ws(' ', u.firstName, u.lastName) END AS customer_name,
           u.email AS email, 'ES' AS country,
           CASE WHEN u.birthDate IS NULL THEN DATE '2023-01-01'
                WHEN regexp_full_match(u.birthDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    THEN make_date(CAST(split_part(u.birthDate, '-', 1) AS BIGINT),
                                   CAST(split_part(u.birthDate, '-', 2) AS BIGINT),
                                   CAST(split_part(u.birthDate, '-', 3) AS BIGINT))
           END AS signup_date,
           'es' AS preferred_language
    FROM batch_users
),
batch_orders AS (
    SELECT batch_timestamp,
           CAST(epoch(CAST(batch_timestamp AS TIMESTAMP)) AS BIGINT) * 1000 + cart_pos AS order_id,
           c.userId AS customer_id, CAST(CAST(batch_timestamp AS TIMESTAMP) AS DATE) AS order_date,
           'completed' AS status, CAST(NULL AS VARCHAR) AS region, 'EUR' AS currency
    FROM batch_carts
),
batch_items AS (
    SELECT batch_timestamp,
           (CAST(epoch(CAST(batch_timestamp AS TIMESTAMP)) AS BIGINT) * 1000 + cart_pos) * 100
               + row_number() OVER (PARTITION BY batch_timestamp ORDER BY cart_pos, item_pos) - 1 AS order_item_id,
           CAST(epoch(CAST(batch_timestamp AS TIMESTAMP)) AS BIGINT) * 1000 + cart_pos AS order_id,
           p.id AS product_id,
           coalesce(p.quantity, 1) AS quantity,
           coalesce(CAST(round_even(p.price * 100, 0) AS BIGINT), 0) AS unit_price_cents
    FROM batch_entries
),
batch_products AS (
    SELECT batch_timestamp, p.id AS product_id,
           coalesce(p.title, 'Product ' || CAST(p.id AS VARCHAR)) AS product_name,
           coalesce(p.category, 'Other') AS category, 'General' AS subcategory,
           coalesce(CAST(round_even(p.price * 100, 0) AS BIGINT), 0) AS unit_price_cents
    FROM batch_entries
    QUALIFY row_number() OVER (PARTITION BY batch_timestamp, p.id ORDER BY cart_pos, item_pos) = 1
),
