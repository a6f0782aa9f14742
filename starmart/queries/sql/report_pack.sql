SELECT 'sales_by_region_category' AS report, row_no, region AS label, category AS sublabel,
       total_sales::DOUBLE AS value
FROM {{sales_by_region_category}}
UNION ALL
SELECT 'top_products', row_no, product_id, product_name, total_revenue FROM {{top_products}}
UNION ALL
SELECT 'monthly_sales_trend', row_no, sales_month, NULL, monthly_sales FROM {{monthly_sales_trend}}
UNION ALL
SELECT 'avg_discount_by_region', row_no, region, NULL, avg_discount_percentage
FROM {{avg_discount_by_region}}
UNION ALL
SELECT 'high_value_transactions', 1, NULL, NULL, high_value_transactions
FROM {{high_value_transactions}}
