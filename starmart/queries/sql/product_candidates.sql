-- The silver sales whose product description the dimension can hold.
FROM silver_sales
WHERE length(product_id) <= 20 AND length(product_name) <= 255
  AND coalesce(length(category), 0) <= 100
