WITH members AS (SELECT *, {'region': region} AS grouped_by FROM gold_transactions)
SELECT * EXCLUDE (buyers) FROM {{sales_measures}}
