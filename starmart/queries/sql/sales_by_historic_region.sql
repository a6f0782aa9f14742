SELECT past.region AS region_then, present.region AS region_now, count(*) AS transactions,
       sum(total_value)::DECIMAL(24, 2) AS total_sales
FROM gold_transactions AS facts
LEFT JOIN {{customer_history}} AS past
    ON past.customer_id = facts.customer_id AND valid_from <= transaction_datetime
   AND coalesce(valid_to, 'infinity') > transaction_datetime
LEFT JOIN gold_customers AS present ON present.customer_id = facts.customer_id
GROUP BY 1, 2
