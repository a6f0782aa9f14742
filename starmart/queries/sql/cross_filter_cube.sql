WITH members AS (
    SELECT *, {'by_region': bits & 1 > 0, 'by_category': bits & 2 > 0, 'by_month': bits & 4 > 0,
               'region': if(bits & 1 > 0, region, NULL),
               'category': if(bits & 2 > 0, category, NULL),
               'sales_month': if(bits & 4 > 0, sales_month, NULL)} AS grouped_by
    FROM (SELECT *, unnest(range(8)) AS bits FROM {{product_facts}})
)
FROM {{sales_measures}}
