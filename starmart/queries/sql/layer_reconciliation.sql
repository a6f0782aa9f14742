SELECT copies IS NOT NULL AS in_raw, s.insert_date IS NOT NULL AS in_silver,
       g.insert_date IS NOT NULL AS in_gold, count(*) AS transactions,
       coalesce(sum(copies), 0)::BIGINT AS raw_rows,
       count(*) FILTER (
           s.insert_date IS NOT NULL AND g.insert_date IS NOT NULL
           AND (s.quantity, s.discount, s.price, s.region, s.date) IS DISTINCT FROM
               (g.quantity, g.discount, g.price, g.region, g.transaction_datetime)) AS differing
FROM (SELECT transaction_id, count(*) AS copies FROM sales_raw WHERE transaction_id NOT NULL GROUP BY 1)
FULL JOIN silver_sales AS s USING (transaction_id)
FULL JOIN gold_transactions AS g USING (transaction_id)
GROUP BY 1, 2, 3
