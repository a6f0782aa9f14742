FROM (
    SELECT *, concat_ws('; ',
        if(regexp_matches(customer_id, 'C[0-9]'), NULL, 'customer_id_unusable'),
        if(length(regexp_extract(customer_id, 'C[0-9]+')) > 20, 'customer_id_length', NULL),
        if(length(trim(region, ' ')) > 20, 'region_length', NULL)) AS dq_errors
    FROM customers_raw
)
WHERE dq_errors <> ''
