WITH moved AS (SELECT 'sales_silver' AS load_name, max(insert_date) FROM {{unloaded_sales}} GROUP BY 1)
FROM etl_metadata ANTI JOIN moved USING (load_name)
UNION ALL
FROM moved
