WITH landed AS (FROM customers_raw UNION ALL BY NAME FROM {{customer_landing}})
FROM (WITH customers_raw AS (FROM landed) FROM {{customer_upsert}})
