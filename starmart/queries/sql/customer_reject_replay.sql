WITH loaded AS {{customer_load}}, mended AS (
    SELECT customer_id, if(err_customer_name = '', customer_name, '') AS customer_name,
           if(err_email = '', email, '') AS email, region, join_date, loyalty_points, insert_date
    FROM {{customer_rejects_csv}}
    WHERE regexp_extract(customer_id, 'C[0-9]+') NOT IN (SELECT customer_id FROM loaded)
)
FROM (WITH customers_raw AS (FROM mended), silver_customers AS (FROM loaded) FROM {{customer_upsert}})
