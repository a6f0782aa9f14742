-- One row per record of the sales files.
WITH files AS (FROM sales_files) FROM {{file_records}}
