SELECT insert_date, input_rows, invalid_rows, invalid_rows / input_rows AS reject_rate,
       sum(invalid_rows) OVER earlier / sum(input_rows) OVER earlier AS baseline_rate
FROM {{load_metrics}}
WINDOW earlier AS (ORDER BY insert_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY invalid_rows * sum(input_rows) OVER earlier > 2 * input_rows * sum(invalid_rows) OVER earlier
