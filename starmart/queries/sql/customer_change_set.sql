WITH compared AS (
    SELECT w.customer_id, s.customer_id IS NULL AS is_new, concat_ws(',',
        CASE WHEN w.customer_name IS DISTINCT FROM s.customer_name THEN 'customer_name' END,
        CASE WHEN w.email IS DISTINCT FROM s.email THEN 'email' END,
        CASE WHEN w.region IS DISTINCT FROM s.region THEN 'region' END,
        CASE WHEN w.join_date IS DISTINCT FROM s.join_date THEN 'join_date' END,
        CASE WHEN w.loyalty_points IS DISTINCT FROM s.loyalty_points THEN 'loyalty_points' END
    ) AS differing
    FROM {{newest_customers}} AS w LEFT JOIN silver_customers AS s ON w.customer_id = s.customer_id
)
SELECT customer_id,
       CASE WHEN is_new THEN 'insert' WHEN differing <> '' THEN 'update' ELSE 'unchanged' END
           AS change_type,
       if(is_new, '', differing) AS changed_columns
FROM compared
