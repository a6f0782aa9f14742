SELECT transaction_id, unnest(broken) AS rule FROM {{checked_sales}}
