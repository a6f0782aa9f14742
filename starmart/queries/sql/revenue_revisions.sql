WITH periods AS (
    SELECT DISTINCT date_trunc('month', insert_date) AS start, start + INTERVAL 1 MONTH AS until
    FROM sales_raw
), silver_sales AS {{sales_known_by}}
SELECT strftime(start, '%Y-%m') AS load_month, strftime(date, '%Y-%m') AS sales_month,
       count(*) AS transactions, sum(total_value)::DECIMAL(24, 2) AS total_sales
FROM {{checked_sales}} WHERE len(broken) = 0
GROUP BY 1, 2
