-- For each period that ends before an "until" of the table "periods", the sales as known by then.
FROM periods JOIN {{sales_validation}} ON insert_date < until AND dq_errors = ''
QUALIFY row_number() OVER (
    PARTITION BY until, transaction_id
    ORDER BY insert_date DESC, customer_id DESC, product_id DESC, product_name DESC, category DESC,
             price DESC, quantity DESC, discount DESC, date DESC, region DESC) = 1
