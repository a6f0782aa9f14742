WITH records AS (
    SELECT 'sales' AS feed, * FROM {{sales_records}}
    UNION ALL SELECT 'customers', * FROM {{customer_records}}
), objects AS (
    SELECT feed, file_name, received_at, '' AS prefix, record AS object FROM records
    UNION ALL
    SELECT feed, file_name, received_at, 'product.', record -> 'product' FROM records
    WHERE json_type(record -> 'product') = 'OBJECT'
), fields AS (
    SELECT *, unnest(json_keys(object)) AS name FROM objects
)
SELECT feed, prefix || name AS field,
       CASE WHEN json_type(object, '/' || name) = 'VARCHAR' THEN 'string'
            WHEN json_type(object, '/' || name) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(object, '/' || name)) END AS json_type,
       count(*) AS records, count(DISTINCT file_name) AS files, min(received_at) AS first_seen
FROM fields
GROUP BY 1, 2, 3
