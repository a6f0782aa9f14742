WITH periods AS (
    SELECT DISTINCT date_trunc('quarter', insert_date)::DATE AS start,
           start + INTERVAL 3 MONTH AS until
    FROM sales_raw
), silver_sales AS {{sales_known_by}},
customers AS (
    SELECT customer_id, min(insert_date) AS customer_since FROM {{customer_cleaning}}
    WHERE length(customer_id) <= 20 AND length(region) <= 20 GROUP BY 1
), products AS (SELECT product_id, min(start) AS product_since FROM {{product_candidates}} GROUP BY 1),
attempts AS (
    SELECT start, transaction_id, total_value, len(broken) = 0 AS fit,
           bool_or((len(broken) = 0 AND customer_since < until AND product_since <= start) IS TRUE)
               OVER (PARTITION BY transaction_id ORDER BY start) AS stored
    FROM {{checked_sales}}
    LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
), booked AS (
    SELECT *, last_value(if(fit AND stored, total_value, NULL) IGNORE NULLS)
                  OVER (PARTITION BY transaction_id ORDER BY start) AS booked_value
    FROM attempts
)
SELECT start AS quarter_start, count(transaction_id) AS silver_rows,
       (SELECT count(*) FROM customers WHERE customer_since < until) AS customers,
       count(*) FILTER (stored) AS fact_rows, count(*) FILTER (NOT (fit AND stored)) AS held_rows,
       sum(booked_value)::DECIMAL(24, 2) AS total_sales
FROM periods LEFT JOIN booked USING (start)
GROUP BY start, until
