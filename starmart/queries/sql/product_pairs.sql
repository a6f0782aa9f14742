WITH items AS (
    SELECT DISTINCT (customer_id, transaction_datetime) AS basket, product_id FROM gold_transactions
), counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS own FROM items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.own * b.own) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.own, b.own HAVING count(*) >= 2
