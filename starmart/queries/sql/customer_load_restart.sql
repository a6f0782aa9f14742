WITH states AS (
    SELECT [1] AS attempts, count(*) AS silver_rows, sum(loyalty_points) AS points
    FROM silver_customers
    UNION ALL SELECT [2, 3, 4], count(*), sum(loyalty_points) FROM {{customer_load}}
), files AS (FROM customer_files)
SELECT attempt,
       (SELECT count(*) FROM customers_raw) + (SELECT count(*) FROM {{customer_landing}}) AS raw_rows,
       (SELECT count(*) FROM {{customer_rejects_csv}}) AS reject_rows,
       silver_rows, coalesce(points, 0)::BIGINT AS silver_points,
       if(attempt > 2, (SELECT count(elements) FROM {{file_status}}), 0) AS processed_files
FROM (SELECT *, unnest(attempts) AS attempt FROM states)
