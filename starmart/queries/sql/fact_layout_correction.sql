WITH outcome AS (
    SELECT sales_month AS old_month, coalesce(strftime(fix.date, '%Y-%m'), sales_month) AS new_month,
           fix.date IS NOT NULL AS fixed,
           if(fix.date IS NULL, facts.total_value, fix.total_value) AS booked
    FROM {{facts}} AS facts
    LEFT JOIN (FROM {{checked_sales}} WHERE len(broken) = 0) AS fix USING (transaction_id)
)
SELECT sales_month, count(*) FILTER (sales_month = new_month) AS transactions,
       (sum(booked) FILTER (sales_month = new_month))::DECIMAL(24, 2) AS total_sales,
       count(*) FILTER (fixed AND old_month = new_month) AS corrected,
       count(*) FILTER (sales_month <> old_month) AS moved_in,
       count(*) FILTER (sales_month <> new_month) AS moved_out
FROM (SELECT *, unnest(list_distinct([old_month, new_month])) AS sales_month FROM outcome)
GROUP BY 1
