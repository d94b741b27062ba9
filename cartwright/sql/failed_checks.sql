, latest AS (
    SELECT results FROM check_runs ORDER BY generated_at DESC, invocation_id DESC LIMIT 1
), flat AS (
    SELECT unnest(results) AS r FROM latest
)
SELECT r.unique_id, r.status, r.message FROM flat WHERE r.status = 'fail'
