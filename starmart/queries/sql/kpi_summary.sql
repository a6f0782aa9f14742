SELECT (SELECT count(*) FROM gold_customers) AS total_customers,
       (SELECT sum(loyalty_points)::BIGINT FROM gold_customers) AS total_loyalty_points,
       sum(total_value)::DECIMAL(24, 2) AS total_sales, avg(total_value) AS avg_sale,
       count(*) FILTER (total_value > 1000) AS high_value_transactions,
       (sum(total_value) FILTER (total_value > 1000))::DECIMAL(24, 2) AS high_value_sales,
       (sum(total_value) FILTER (in_last_year))::DECIMAL(24, 2) AS sales_ytd
FROM (
    SELECT *, year(transaction_datetime) = max(year(transaction_datetime)) OVER () AS in_last_year
    FROM gold_transactions
)
