-- The watermark of the sales load.
SELECT coalesce(max(last_insert_date), TIMESTAMP '1900-01-01') AS mark
FROM etl_metadata WHERE load_name = 'sales_silver'
