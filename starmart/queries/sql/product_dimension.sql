WITH winners AS (
    SELECT product_id, product_name, category FROM {{product_candidates}}
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY update_date DESC, transaction_id DESC) = 1
)
SELECT winners.*, coalesce(insert_date, TIMESTAMP '2026-04-01') AS insert_date,
       TIMESTAMP '2026-04-01' AS update_date
FROM winners LEFT JOIN gold_products USING (product_id)
UNION ALL
FROM gold_products ANTI JOIN winners USING (product_id)
