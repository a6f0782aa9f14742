-- The stored state after one uninterrupted incremental load.
WITH extracted AS {{unloaded_sales}}
SELECT (SELECT count(*) FROM extracted) AS extracted_rows, count(*) AS silver_rows,
       coalesce(sum(quantity), 0)::BIGINT AS silver_quantity,
       (SELECT count(*) FROM extracted WHERE dq_errors <> '') AS reject_rows,
       coalesce((SELECT max(insert_date) FROM extracted), {{sales_watermark}}) AS mark
FROM {{sales_incremental_load}}
