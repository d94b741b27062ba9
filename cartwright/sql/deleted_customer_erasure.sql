, gone AS (
    SELECT customer_id FROM customer_extracts GROUP BY customer_id
    HAVING max(CAST(extracted_at AS DATE)) < (SELECT max(CAST(extracted_at AS DATE)) FROM customer_extracts)
),
ids AS (
    SELECT list(customer_id) AS erased FROM gone
)
SELECT batch_timestamp,
       list_transform(users, lambda u: CASE WHEN coalesce(list_contains(erased, u.id), false)
           THEN {'id': u.id, 'firstName': NULL::VARCHAR, 'lastName': NULL::VARCHAR, 'email': NULL::VARCHAR, 'birthDate': NULL::VARCHAR}
           ELSE u END) AS users,
       carts
FROM api_batches, ids
