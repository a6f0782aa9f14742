-- The newest cleaned row of each raw customer, among those that silver can hold.
SELECT customer_id, customer_name, email, region, join_date, loyalty_points, insert_date
FROM (FROM {{customer_cleaning}} UNION ALL BY NAME SELECT '' AS file_name, 0 AS record_no WHERE false)
WHERE length(customer_id) <= 20 AND length(region) <= 20
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY insert_date DESC, file_name DESC, record_no DESC, customer_name DESC, email DESC,
             region DESC, join_date DESC, loyalty_points DESC) = 1
