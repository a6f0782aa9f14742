-- The standardised customer records with one error column per intake rule.
SELECT *, if(trim(customer_id, ' ') = '', 'customer_id is NULL', '') AS err_customer_id,
       if(length(email) > 50, 'email length > 50', '') AS err_email,
       if(length(customer_name) > 50, 'customer_name length > 50', '') AS err_customer_name
FROM (
    SELECT file_name, record_no, coalesce(record ->> 'customer_id', '') AS customer_id,
           coalesce(record ->> 'customer_name', '') AS customer_name,
           lower(coalesce(record ->> 'email', '')) AS email,
           coalesce(record ->> 'region', '') AS region,
           coalesce(record ->> 'join_date', '') AS join_date,
           coalesce(record ->> 'loyalty_points', '') AS loyalty_points, received_at AS insert_date
    FROM {{customer_records}}
)
