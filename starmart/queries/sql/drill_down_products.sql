WITH members AS (
    SELECT *, {'depth': depth, 'region': if(depth >= 1, region, NULL),
               'category': if(depth >= 2, category, NULL),
               'product_id': if(depth >= 3, product_id, NULL)} AS grouped_by
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM {{product_facts}})
)
SELECT * EXCLUDE (buyers) FROM {{sales_measures}}
