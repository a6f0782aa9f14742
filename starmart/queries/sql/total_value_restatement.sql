WITH silver_sales AS (FROM gold_transactions)
SELECT transaction_id, total_value AS booked_value, value_fraction AS restated_value,
       CASE WHEN total_value IS NULL THEN 'missing' WHEN total_value = value_percent THEN 'percent'
            ELSE 'other' END AS cause
FROM gold_transactions JOIN {{total_value_percent}} USING (transaction_id)
WHERE value_fraction IS NOT NULL AND value_fraction IS DISTINCT FROM total_value
