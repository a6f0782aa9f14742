WITH spellings AS (
    SELECT region, count(*) AS transactions, sum(total_value)::DECIMAL(24, 2) AS total_sales,
           upper(trim(regexp_replace(region, '[ \t\r\n]+', ' ', 'g'), ' ')) AS meaning
    FROM gold_transactions WHERE region IS NOT NULL GROUP BY region
), usual AS (
    SELECT meaning, first(region ORDER BY transactions DESC, region) AS usual_region
    FROM spellings GROUP BY meaning
)
SELECT region, usual_region, transactions, total_sales
FROM spellings JOIN usual USING (meaning) WHERE region <> usual_region
