SELECT invocation_id, generated_at,
       CAST(len(results) AS BIGINT) AS total,
       CAST(len(list_filter(results, lambda x: x.status = 'pass')) AS BIGINT) AS passed,
       CAST(len(list_filter(results, lambda x: x.status = 'fail')) AS BIGINT) AS failed,
       coalesce(len(list_filter(results, lambda x: x.status = 'pass')) * 100.0 / nullif(len(results), 0), 0.0)
           AS pass_pct
FROM check_runs
