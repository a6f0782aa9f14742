SELECT customer_id, region, loyalty_points, coalesce(sales, 0) AS transactions, total_sales,
       coalesce(high_value, 0) AS high_value_transactions, first_sale, last_sale, top_category
FROM gold_customers
LEFT JOIN (
    SELECT customer_id, count(*) AS sales, sum(total_value)::DECIMAL(24, 2) AS total_sales,
           count(*) FILTER (total_value > 1000) AS high_value,
           min(transaction_datetime) AS first_sale, max(transaction_datetime) AS last_sale
    FROM gold_transactions GROUP BY 1
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, category AS top_category FROM {{product_facts}}
    WHERE category IS NOT NULL AND total_value IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(total_value) DESC, category) = 1
) USING (customer_id)
