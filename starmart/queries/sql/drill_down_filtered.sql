WITH kept AS (
    FROM {{product_facts}}
    WHERE region IN ('Varnmark', 'Kestmoor') AND category IN ('Audio', 'Optics')
      AND transaction_datetime::DATE BETWEEN '2023-08-20' AND '2024-02-10'
), levels (hierarchy, depth, unit) AS (
    VALUES ('products', 0, NULL), ('products', 1, NULL), ('products', 2, NULL), ('products', 3, NULL),
           ('time', 0, NULL), ('time', 1, 'year'), ('time', 2, 'quarter'), ('time', 3, 'month'),
           ('time', 4, 'day')
), members AS (
    SELECT kept.*, {
        'hierarchy': hierarchy, 'depth': depth,
        'region': if(hierarchy = 'products' AND depth >= 1, region, NULL),
        'category': if(hierarchy = 'products' AND depth >= 2, category, NULL),
        'product_id': if(hierarchy = 'products' AND depth >= 3, product_id, NULL),
        'period_start': date_trunc(unit, transaction_datetime)::DATE
    } AS grouped_by
    FROM levels LEFT JOIN kept ON true
    WHERE depth = 0 OR transaction_id IS NOT NULL
)
FROM {{sales_measures}}
