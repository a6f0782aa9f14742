WITH members AS (
    SELECT *, {'depth': depth, 'period_start': date_trunc(unit, transaction_datetime)::DATE}
                  AS grouped_by
    FROM (
        SELECT *, unnest([0, 1, 2, 3, 4]) AS depth,
               unnest([NULL, 'year', 'quarter', 'month', 'day']) AS unit
        FROM gold_transactions
    )
)
FROM {{sales_measures}}
