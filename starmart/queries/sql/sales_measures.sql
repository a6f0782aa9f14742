-- The five sales measures for each value of the struct "grouped_by" in the table "members".
SELECT grouped_by.*, * EXCLUDE (grouped_by)
FROM (
    SELECT grouped_by, count(transaction_id) AS transactions,
           sum(total_value)::DECIMAL(24, 2) AS total_sales, avg(total_value) AS avg_sale,
           count(*) FILTER (total_value > 1000) AS high_value_transactions,
           (sum(total_value) FILTER (total_value > 1000))::DECIMAL(24, 2) AS high_value_sales,
           count(DISTINCT customer_id) AS buyers
    FROM members GROUP BY 1
)
