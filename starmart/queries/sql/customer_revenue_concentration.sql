SELECT *, row_number() OVER ranking AS row_no,
       (sum(total_sales) OVER ranking)::DECIMAL(24, 2) AS cumulative_sales,
       sum(total_sales) OVER ranking / nullif(sum(total_sales) OVER (), 0) AS cumulative_share
FROM (
    SELECT customer_id, coalesce(sum(total_value), 0)::DECIMAL(24, 2) AS total_sales
    FROM gold_transactions GROUP BY 1
)
WINDOW ranking AS (ORDER BY total_sales DESC, customer_id)
