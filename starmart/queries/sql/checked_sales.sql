-- The silver sales with their value and the list of fact constraints that they break.
SELECT *, try_cast(amount AS DECIMAL(14, 2)) AS total_value, list_filter([
    CASE WHEN customer_id IS NULL THEN 'customer_id_null' END,
    CASE WHEN product_id IS NULL THEN 'product_id_null' END,
    CASE WHEN quantity IS NULL THEN 'quantity_null' END,
    CASE WHEN price IS NULL THEN 'price_null' END,
    CASE WHEN date IS NULL THEN 'date_null' END,
    CASE WHEN length(transaction_id) > 30 THEN 'transaction_id_length' END,
    CASE WHEN length(customer_id) > 20 THEN 'customer_id_length' END,
    CASE WHEN length(product_id) > 20 THEN 'product_id_length' END,
    CASE WHEN length(region) > 50 THEN 'region_length' END,
    CASE WHEN quantity <= 0 THEN 'quantity_range' END,
    CASE WHEN discount < 0 OR discount > 100 THEN 'discount_range' END,
    CASE WHEN abs(amount) >= 1000000000000 THEN 'total_value_range' END
], lambda name: name IS NOT NULL) AS broken
FROM (
    SELECT *, round(quantity * price::DECIMAL(22, 2) * (1 - discount), 2) AS amount
    FROM silver_sales
)
