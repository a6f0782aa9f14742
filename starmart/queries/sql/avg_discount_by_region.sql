SELECT region, avg(discount * 100) / 100 AS avg_discount_percentage,
       (row_number() OVER (ORDER BY avg(discount * 100) DESC NULLS FIRST, region))::INT AS row_no
FROM gold_transactions GROUP BY 1
