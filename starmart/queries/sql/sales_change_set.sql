WITH judged AS {{unloaded_sales}}, compared AS (
    SELECT w.transaction_id, s.transaction_id IS NULL AS is_new, versions, concat_ws(',',
        CASE WHEN w.customer_id IS DISTINCT FROM s.customer_id THEN 'customer_id' END,
        CASE WHEN w.product_id IS DISTINCT FROM s.product_id THEN 'product_id' END,
        CASE WHEN w.product_name IS DISTINCT FROM s.product_name THEN 'product_name' END,
        CASE WHEN w.category IS DISTINCT FROM s.category THEN 'category' END,
        CASE WHEN w.price IS DISTINCT FROM s.price THEN 'price' END,
        CASE WHEN w.quantity IS DISTINCT FROM s.quantity THEN 'quantity' END,
        CASE WHEN w.discount IS DISTINCT FROM s.discount THEN 'discount' END,
        CASE WHEN w.date IS DISTINCT FROM s.date THEN 'date' END,
        CASE WHEN w.region IS DISTINCT FROM s.region THEN 'region' END) AS differing
    FROM {{newest_sales}} AS w LEFT JOIN silver_sales AS s ON w.transaction_id = s.transaction_id
)
SELECT transaction_id,
       CASE WHEN is_new THEN 'insert' WHEN differing <> '' THEN 'update' ELSE 'unchanged' END
           AS change_type,
       if(is_new, '', differing) AS changed_columns, versions
FROM compared
