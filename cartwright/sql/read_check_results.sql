, flat AS (
    SELECT invocation_id, generated_at, generate_subscripts(results, 1) AS i, unnest(results) AS r
    FROM check_runs
)
SELECT invocation_id, generated_at, CAST(i - 1 AS INTEGER) AS pos, r.unique_id, r.status, r.failures,
       r.message, r.execution_time
FROM flat
