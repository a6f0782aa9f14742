WITH RECURSIVE addresses AS (SELECT DISTINCT customer_id, email FROM {{customer_cleaning}}),
anchored AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY email) AS anchor
    FROM addresses WHERE email IS NOT NULL
), links(one, other) AS (FROM anchored UNION SELECT anchor, customer_id FROM anchored),
reachable(customer_id, member) AS (
    SELECT DISTINCT customer_id, customer_id FROM addresses
    UNION SELECT customer_id, other FROM reachable JOIN links ON member = one
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY 1
