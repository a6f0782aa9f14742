SELECT transaction_id, total_value, fact.customer_id, fact.product_id,
       sale.customer_id AS corrected_customer_id, sale.product_id AS corrected_product_id
FROM gold_transactions AS fact JOIN silver_sales AS sale USING (transaction_id)
WHERE fact.customer_id <> sale.customer_id OR fact.product_id <> sale.product_id
