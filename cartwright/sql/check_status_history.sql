, flat AS (
    SELECT invocation_id, generated_at, unnest(results) AS r FROM check_runs
)
SELECT unique_id, runs, fails, errors, last.status AS last_status, last.failures AS last_failures
FROM (
SELECT r.unique_id AS unique_id,
       CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE r.status = 'fail') AS BIGINT) AS fails,
       CAST(count(*) FILTER (WHERE r.status = 'error') AS BIGINT) AS errors,
       arg_max({'status': r.status, 'failures': r.failures}, (generated_at, invocation_id)) AS last
FROM flat
GROUP BY r.unique_id
)
