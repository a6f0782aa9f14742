SELECT buyer.region, 100 * avg(discount) AS avg_discount_pct
FROM gold_transactions JOIN gold_customers AS buyer USING (customer_id) GROUP BY 1
