WITH months AS (
    SELECT product_id,
           unnest(generate_series(date_trunc('month', min(transaction_datetime)),
                                  (SELECT max(transaction_datetime) FROM gold_transactions),
                                  INTERVAL 1 MONTH)) AS month
    FROM gold_transactions GROUP BY 1
), totals AS (
    SELECT product_id, month, coalesce(sum(total_value), 0)::DECIMAL(24, 2) AS monthly_sales,
           (sum(monthly_sales) OVER (PARTITION BY product_id, year(month) ORDER BY month))
               ::DECIMAL(24, 2) AS sales_ytd
    FROM months
    LEFT JOIN (SELECT *, date_trunc('month', transaction_datetime) AS month FROM gold_transactions)
        USING (product_id, month)
    GROUP BY 1, 2
)
SELECT this.product_id, strftime(this.month, '%Y-%m') AS sales_month, this.monthly_sales,
       this.sales_ytd, prior.sales_ytd AS prior_ytd,
       if(prior.sales_ytd > 0, (this.sales_ytd - prior.sales_ytd) / prior.sales_ytd, NULL) AS growth
FROM totals AS this
LEFT JOIN totals AS prior
    ON prior.product_id = this.product_id AND prior.month = this.month - INTERVAL 1 YEAR
