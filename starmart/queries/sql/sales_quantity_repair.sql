WITH repaired AS (
    SELECT * REPLACE (abs(quantity::BIGINT) AS quantity) FROM sales_raw WHERE quantity < 0
)
FROM (WITH sales_raw AS (FROM repaired) FROM {{sales_validation}})
