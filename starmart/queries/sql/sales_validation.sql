SELECT *, concat_ws('; ',
    CASE WHEN transaction_id IS NULL THEN 'Missing transaction_id' END,
    CASE WHEN customer_id IS NULL THEN 'Missing customer_id' END,
    CASE WHEN price IS NULL THEN 'Missing price' END,
    CASE WHEN quantity <= 0 THEN 'Invalid quantity' END,
    CASE WHEN discount < 0 OR discount > 1 THEN 'Invalid discount' END) AS dq_errors
FROM (
    SELECT * REPLACE (nullif(regexp_extract(customer_id, 'C[0-9]+'), '') AS customer_id,
                      coalesce(discount, 0)::DECIMAL(5, 2) AS discount)
    FROM sales_raw
)
