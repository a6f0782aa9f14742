SELECT 'customer_id' AS lookup_column, customer_id AS lookup_value, *
FROM gold_transactions WHERE customer_id IN ('C500500', 'C1000002', 'C0')
UNION ALL
SELECT 'product_id', product_id, *
FROM gold_transactions WHERE product_id IN ('P41000', 'P41200', 'P0')
