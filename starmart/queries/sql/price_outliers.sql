SELECT transaction_id, product_id, price, usual_price
FROM silver_sales JOIN (
    SELECT product_id, list_sort(list(price))[(count(price) + 1) // 2] AS usual_price
    FROM silver_sales GROUP BY 1
) USING (product_id)
WHERE 10 * abs(price - usual_price) > abs(usual_price)
