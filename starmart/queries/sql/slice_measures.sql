WITH matches AS (
    SELECT *, transaction_datetime::DATE AS day,
           unnest(['region', 'product', 'product_name', 'category', 'period', 'combined']) AS slice,
           unnest([region IN ('Varnmark', 'Kestmoor'), product_id = 'P41000',
                   product_name = (SELECT product_name FROM gold_products WHERE product_id = 'P41000'),
                   category IN ('Audio', 'Optics'), true,
                   region IN ('Varnmark', 'Kestmoor') AND category IN ('Audio', 'Optics')]) AS chosen
    FROM {{product_facts}}
), members AS (
    SELECT *, {'slice': slice} AS grouped_by
    FROM (
        FROM matches
        WHERE chosen AND (slice NOT IN ('period', 'combined')
                          OR day BETWEEN '2023-04-01' AND '2023-09-30')
        UNION ALL BY NAME
        SELECT unnest(['region', 'product', 'product_name', 'category', 'period', 'combined']) AS slice
    )
), year_to_date AS (
    SELECT slice, sum(total_value)::DECIMAL(24, 2) AS sales_ytd FROM matches
    WHERE chosen AND if(slice IN ('period', 'combined'), day BETWEEN '2023-01-01' AND '2023-09-30',
                        year(day) = (SELECT year(max(transaction_datetime)) FROM gold_transactions))
    GROUP BY 1
)
SELECT * EXCLUDE (buyers) FROM {{sales_measures}} LEFT JOIN year_to_date USING (slice)
