SELECT 'region_bar' AS visual, region AS label, total_sales::DOUBLE AS value FROM {{sales_by_region}}
UNION ALL SELECT 'month_line', sales_month, monthly_sales FROM {{monthly_sales_trend}}
UNION ALL SELECT 'product_table', product_id, total_revenue FROM {{top_products}}
UNION ALL SELECT 'loyalty_donut', region, share_pct FROM {{loyalty_share_by_region}}
UNION ALL
SELECT 'cards',
       unnest(['total_customers', 'total_sales', 'avg_sale', 'high_value_transactions', 'sales_ytd']),
       unnest([total_customers, total_sales, avg_sale, high_value_transactions, sales_ytd])
FROM {{kpi_summary}}
