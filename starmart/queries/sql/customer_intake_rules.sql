WITH unmarked AS (SELECT * REPLACE (regexp_replace(body, '^\x{FEFF}', '') AS body) FROM customer_files)
SELECT *, err_customer_id || err_email || err_customer_name || err_email_format
          || err_loyalty_points || err_region = '' AS accepted
FROM (
    WITH customer_files AS (FROM unmarked)
    SELECT customer_id, customer_name, email, region, loyalty_points, insert_date, join_date,
           err_customer_id, err_email, err_customer_name,
           if(length(email) <= 150
                  AND regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'),
              '', 'Invalid email') AS err_email_format,
           if(try_cast(regexp_extract(loyalty_points, '^ *[+-]?\d+ *$') AS INT) BETWEEN 0 AND 1000000,
              '', 'Invalid loyalty_points') AS err_loyalty_points,
           if(upper(trim(region, ' ')) IN ('VARNMARK', 'SELVANE', 'KESTMOOR', 'LOWER OMBRY',
                                           'TARNWICK', 'ØLVMERE', 'QUILL ISLES'),
              '', 'Invalid region') AS err_region
    FROM {{customer_intake}}
)
