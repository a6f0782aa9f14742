FROM (
    SELECT sales.* EXCLUDE (amount, total_value, broken),
           concat_ws('; ', nullif(array_to_string(broken, '; '), ''),
                     if(missing_customer, 'customer_id_unknown', NULL),
                     if(missing_product, 'product_id_unknown', NULL)) AS dq_errors,
           len(broken) = 0 AS is_orphan
    FROM {{checked_sales}} AS sales
    LEFT JOIN (FROM {{foreign_key_orphans}} ANTI JOIN gold_transactions USING (transaction_id))
        USING (transaction_id)
)
WHERE dq_errors <> ''
