WITH sent AS (
    SELECT * REPLACE ('C0' AS customer_id),
           [customer_id, customer_name, email, region, join_date, loyalty_points] AS originals
    FROM customers_raw
), pairs AS (
    WITH customers_raw AS (FROM sent)
    SELECT unnest(['customer_id', 'customer_name', 'email', 'region', 'join_date',
                   'loyalty_points']) AS field,
           unnest(originals) AS original,
           unnest([nullif(regexp_extract(originals[1], 'C[0-9]+'), ''), customer_name, email, region,
                   join_date::VARCHAR, loyalty_points::VARCHAR]) AS cleaned
    FROM {{customer_cleaning}}
)
SELECT field,
       CASE WHEN coalesce(trim(original, ' '), '') = '' THEN 'missing'
            WHEN cleaned = original THEN 'kept'
            WHEN coalesce(cleaned, 'NA') = 'NA' THEN 'lost'
            WHEN field = 'loyalty_points'
                 AND try_cast(regexp_extract(original, '^ *[+-]?\d+ *$') AS INT) IS NULL THEN 'lost'
            ELSE 'rewritten' END AS outcome,
       count(*) AS row_count
FROM pairs GROUP BY 1, 2
