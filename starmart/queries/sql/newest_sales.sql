-- The newest valid version of each sale in the validated table "judged".
SELECT transaction_id, customer_id, product_id, product_name, category, price, quantity, discount,
       date, region, min(insert_date) OVER sale AS first_insert_date,
       insert_date AS last_insert_date, count(*) OVER sale AS versions
FROM (
    FROM judged
    UNION ALL BY NAME
    SELECT NULL::TIMESTAMP AS received_at, '' AS file_name, 0 AS record_no WHERE false
)
WHERE dq_errors = ''
WINDOW sale AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY insert_date DESC, received_at DESC, file_name DESC, record_no DESC, customer_id DESC,
             product_id DESC, product_name DESC, category DESC, price DESC, quantity DESC,
             discount DESC, date DESC, region DESC) = 1
