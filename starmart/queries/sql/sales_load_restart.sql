WITH early AS (FROM sales_raw WHERE insert_date < TIMESTAMP '2025-07-01'),
first_part AS (WITH sales_raw AS (FROM early) FROM {{sales_load_outcome}}),
whole AS {{sales_load_outcome}}
SELECT 1 AS run_no, * REPLACE ({{sales_watermark}} AS mark) FROM first_part
UNION ALL SELECT 2, * FROM first_part
UNION ALL
SELECT 3, * REPLACE (extracted_rows - (SELECT extracted_rows FROM first_part) AS extracted_rows)
FROM whole
UNION ALL SELECT 4, * REPLACE (0 AS extracted_rows) FROM whole
