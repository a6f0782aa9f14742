SELECT customer_id, customer_name, email, region, loyalty_points, insert_date, join_date,
       err_customer_id, err_email, err_customer_name
FROM {{customer_intake}} WHERE err_customer_id || err_email || err_customer_name <> ''
