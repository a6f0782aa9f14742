SELECT * EXCLUDE (err_customer_id, err_email, err_customer_name)
FROM {{customer_intake}} WHERE err_customer_id || err_email || err_customer_name = ''
