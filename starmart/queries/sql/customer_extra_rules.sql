FROM (
    SELECT *, concat_ws('; ',
        if(length(email) <= 150
               AND regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'),
           NULL, 'Invalid email'),
        if(try_cast(regexp_extract(loyalty_points, '^ *[+-]?\d+ *$') AS INT) BETWEEN 0 AND 1000000,
           NULL, 'Invalid loyalty_points'),
        if(upper(trim(region, ' ')) IN ('VARNMARK', 'SELVANE', 'KESTMOOR', 'LOWER OMBRY',
                                        'TARNWICK', 'ØLVMERE', 'QUILL ISLES'),
           NULL, 'Invalid region')) AS dq_errors
    FROM customers_raw
)
WHERE dq_errors <> ''
