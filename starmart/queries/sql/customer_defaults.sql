SELECT file_name, record_no, record ->> 'customer_id' AS customer_id,
       if(has_region, record ->> 'region', 'NA') AS region,
       if(has_points, record ->> 'loyalty_points', '0') AS loyalty_points,
       2 - has_region::INT - has_points::INT AS defaults_used, TIMESTAMP '2026-04-01' AS update_date
FROM (
    SELECT *, 'region' IN json_keys(record) AS has_region,
           'loyalty_points' IN json_keys(record) AS has_points
    FROM {{customer_records}}
)
