-- One row per record of the customer files.
WITH files AS (FROM customer_files) FROM {{file_records}}
