SELECT count(*) FILTER (total_value > 1000) AS high_value_transactions,
       (sum(total_value) FILTER (total_value > 1000))::DECIMAL(24, 2) AS high_value_sales
FROM gold_transactions
