SELECT * EXCLUDE (lags), lags[(len(lags) + 1) // 2] AS median_lag,
       lags[(95 * len(lags) + 99) // 100] AS p95_lag, lags[-1] AS max_lag
FROM (
    SELECT insert_date::DATE AS load_day, count(*) AS input_rows,
           count(*) - count(date) AS undated_rows,
           count(*) FILTER (date > insert_date) AS future_rows,
           list_sort(list((epoch_us(insert_date) - epoch_us(date)) // 1000000)
                         FILTER (date <= insert_date)) AS lags
    FROM sales_raw GROUP BY 1
)
