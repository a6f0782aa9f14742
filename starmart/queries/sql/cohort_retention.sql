WITH members AS (
    SELECT customer_id, join_date, strftime(join_date, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM gold_customers WHERE join_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', join_date, transaction_datetime::DATE)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS buyers, buyers / cohort_size AS retention,
       sum(total_value)::DECIMAL(24, 2) AS total_sales
FROM members JOIN gold_transactions USING (customer_id)
WHERE months_since >= 0 GROUP BY 1, 2, 3
