SELECT region, count(*) AS customers, sum(loyalty_points)::BIGINT AS points,
       100 * points / nullif(sum(points) OVER (), 0) AS share_pct
FROM gold_customers GROUP BY 1
