SELECT count(*) FILTER (exact_value > 1000) AS high_value_transactions FROM {{product_facts}}
