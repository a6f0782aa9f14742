SELECT transaction_id, count(*) FILTER (dq_errors <> '') AS rejected_rows, last_rejected_at,
       min(insert_date) FILTER (insert_date > last_rejected_at) AS resolved_at,
       CASE WHEN resolved_at IS NOT NULL THEN 'resolved' WHEN rejected_rows < count(*) THEN 'stale'
            ELSE 'open' END AS status
FROM (
    SELECT *, max(insert_date) FILTER (dq_errors <> '') OVER (PARTITION BY transaction_id)
                  AS last_rejected_at
    FROM {{sales_validation}} WHERE transaction_id IS NOT NULL
)
WHERE last_rejected_at IS NOT NULL GROUP BY transaction_id, last_rejected_at
