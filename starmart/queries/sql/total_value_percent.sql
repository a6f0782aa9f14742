SELECT transaction_id,
       try_cast(round(gross * (1 - discount), 2) AS DECIMAL(14, 2)) AS value_fraction,
       try_cast(round(gross * (1 - discount * 0.01), 2) AS DECIMAL(14, 2)) AS value_percent
FROM (SELECT *, quantity * price::DECIMAL(22, 2) AS gross FROM silver_sales)
