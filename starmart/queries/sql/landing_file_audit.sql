SELECT feed, file_name,
       CASE WHEN len(elements) > 0 THEN 'loaded'
            WHEN len(elements) = 0 OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
            ELSE 'malformed' END AS status,
       coalesce(len(elements), 0) AS records, strlen(body) AS size_bytes
FROM (
    (WITH files AS (FROM sales_files) SELECT 'sales' AS feed, * FROM {{file_status}})
    UNION ALL
    (WITH files AS (FROM customer_files) SELECT 'customers', * FROM {{file_status}})
)
