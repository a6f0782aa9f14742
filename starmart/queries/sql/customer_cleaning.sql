SELECT * REPLACE (
    regexp_extract(customer_id, 'C[0-9]+') AS customer_id,
    if(regexp_full_match(customer_name, '[^!@#$%^&*()]{1,100}') AND trim(customer_name, ' ') <> '',
       trim(regexp_replace(customer_name, '[ \t-\r]*[0-9]+$', ''), ' '), 'NA') AS customer_name,
    if(length(email) <= 150
           AND regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'),
       lower(email), NULL) AS email,
    coalesce(nullif(nullif(upper(trim(region, ' ')), ''), 'UNKNOWN'), 'NA') AS region,
    if(regexp_matches(join_date, '^\d{4}-\d\d-\d\d(T|$)|^\d{4}/\d\d/\d\d$'),
       try_cast(join_date[:10] AS DATE), NULL) AS join_date,
    least(1000000, greatest(0, try_cast(regexp_extract(loyalty_points, '^ *[+-]?\d+ *$') AS INT)))
        AS loyalty_points)
FROM customers_raw WHERE regexp_matches(customer_id, 'C[0-9]')
