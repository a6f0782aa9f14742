WITH states AS (
    FROM {{customer_cleaning}}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, insert_date
        ORDER BY customer_name DESC, email DESC, region DESC, join_date DESC,
                 loyalty_points DESC) = 1
), changes AS (
    FROM (SELECT *, (customer_name, email, region, join_date, loyalty_points) AS state FROM states)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY insert_date)
)
SELECT customer_id, (row_number() OVER history)::INT AS version_no, customer_name, email, region,
       join_date, loyalty_points, insert_date AS valid_from, lead(insert_date) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY customer_id ORDER BY insert_date)
