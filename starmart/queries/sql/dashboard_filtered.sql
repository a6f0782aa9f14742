WITH year_to_date AS (
    SELECT gold_transactions.* FROM gold_transactions JOIN gold_products USING (product_id)
    WHERE region IN ('Varnmark', 'Kestmoor') AND category IN ('Audio', 'Optics')
      AND transaction_datetime::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-09-30'
)
FROM (
    WITH gold_transactions AS (FROM year_to_date WHERE transaction_datetime >= DATE '2023-04-01')
    FROM {{dashboard_refresh}}
)
WHERE visual <> 'cards' OR label <> 'sales_ytd'
UNION ALL
SELECT 'cards', 'sales_ytd', sum(total_value)::DOUBLE FROM year_to_date
