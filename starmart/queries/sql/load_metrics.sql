SELECT *
FROM (
    SELECT insert_date, count(*) AS input_rows, count(*) - count(discount) AS discounts_filled,
           count(*) - count(date) AS bad_dates
    FROM sales_raw GROUP BY 1
) JOIN (
    SELECT insert_date, count(*) FILTER (dq_errors = '') AS valid_rows,
           count(*) FILTER (dq_errors <> '') AS invalid_rows
    FROM {{sales_validation}} GROUP BY 1
) USING (insert_date)
