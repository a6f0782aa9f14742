WITH landed AS (
    FROM sales_raw
    UNION ALL BY NAME
    SELECT * REPLACE (TIMESTAMP '2026-04-01' AS insert_date), records.insert_date AS received_at
    FROM {{sales_landing}} AS records
)
FROM (WITH sales_raw AS (FROM landed) FROM {{sales_incremental_load}})
