SELECT product_id, observations,
       if(abs(intercept) < 1e-9, 0, intercept) AS intercept, if(abs(slope) < 1e-9, 0, slope) AS slope,
       if(abs(r_squared) < 1e-9, 0, r_squared) AS r_squared
FROM (
    SELECT product_id, count(*) AS observations,
           observations * sum(x * y) - sum(x) * sum(y) AS xy,
           nullif(observations * sum(x * x) - sum(x) * sum(x), 0) AS xx,
           nullif(observations * sum(y * y) - sum(y) * sum(y), 0) AS yy,
           100 * xy / xx AS slope, avg(y) - xy / xx * avg(x) AS intercept,
           (xy / xx) * (xy / yy) AS r_squared
    FROM (
        SELECT product_id, (discount * 100)::HUGEINT AS x, quantity::HUGEINT AS y
        FROM gold_transactions WHERE discount IS NOT NULL
    )
    GROUP BY 1
)
