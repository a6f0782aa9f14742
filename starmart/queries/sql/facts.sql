-- The facts with their month and their exact, recomputed value.
SELECT *, strftime(transaction_datetime, '%Y-%m') AS sales_month,
       quantity * price::DECIMAL(22, 2) * (1 - discount) AS exact_value
FROM gold_transactions
