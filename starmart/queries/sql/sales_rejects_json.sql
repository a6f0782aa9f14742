SELECT * EXCLUDE (dq_errors) REPLACE (strftime(date, '%Y-%m-%d %H:%M:%S') AS date,
                                      strftime(insert_date, '%Y-%m-%d %H:%M:%S') AS insert_date),
       '2026-04-01 00:00:00' AS update_date, dq_errors
FROM {{unloaded_sales}} WHERE dq_errors <> ''
