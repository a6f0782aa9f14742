WITH loaded AS {{sales_incremental_load}}, extracted AS {{unloaded_sales}}, mended AS (
    SELECT * REPLACE (date_trunc('second', date) AS date, -quantity AS quantity, '' AS dq_errors,
                      date_trunc('second', insert_date) AS insert_date)
    FROM extracted WHERE dq_errors = 'Invalid quantity' AND quantity BETWEEN -2147483647 AND -1
), judged AS (
    FROM mended WHERE NOT EXISTS (
        FROM {{sales_validation}} AS sent
        WHERE sent.dq_errors = '' AND sent.transaction_id = mended.transaction_id
          AND sent.insert_date >= mended.insert_date)
), rescued AS {{newest_sales}}
SELECT rescued.* EXCLUDE (first_insert_date, last_insert_date, versions),
       coalesce(loaded.insert_date,
                (SELECT max(insert_date) + INTERVAL 1 MICROSECOND FROM extracted)) AS insert_date,
       TIMESTAMP '2026-04-01' AS update_date
FROM rescued LEFT JOIN loaded USING (transaction_id)
UNION ALL
FROM loaded ANTI JOIN rescued USING (transaction_id)
