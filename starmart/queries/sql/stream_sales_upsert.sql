WITH judged AS {{sales_validation}}
SELECT * EXCLUDE (versions) RENAME (first_insert_date AS insert_date) FROM {{newest_sales}}
