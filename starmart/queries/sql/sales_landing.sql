SELECT file_name, record_no,
       record ->> 'transaction_id' AS transaction_id, record ->> 'customer_id' AS customer_id,
       record ->> '$.product.id' AS product_id, record ->> '$.product.name' AS product_name,
       record ->> '$.product.category' AS category,
       try_cast(record ->> '$.product.price' AS DECIMAL(10, 2)) AS price,
       try_cast(regexp_extract(record ->> 'quantity', '^ *[+-]?\d+ *$') AS INT) AS quantity,
       try_cast(record ->> 'discount' AS DECIMAL(5, 2)) AS discount,
       month_first AS date, record ->> 'region' AS region, received_at AS insert_date
FROM {{sales_records}}
LEFT JOIN {{sale_date_parsing}} ON date_text = (record ->> 'date')
