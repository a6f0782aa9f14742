WITH texts AS (
    SELECT record ->> 'date' AS date_text, count(*) AS records FROM {{sales_records}} GROUP BY 1
), shapes AS (
    SELECT *, regexp_replace(regexp_replace(date_text, '\d{4}', 'Y'), '\d\d?', 'n', 'g') AS shape
    FROM texts WHERE date_text IS NOT NULL
), year_first AS (
    SELECT *, CASE shape
        WHEN 'Y/n/n n:n:n' THEN try_strptime(date_text, '%Y/%m/%d %H:%M:%S')
        WHEN 'Y-n-nTn:n:n' THEN try_strptime(date_text, '%Y-%m-%dT%H:%M:%S')
        WHEN 'Y-n-nTn:n:nZ' THEN try_strptime(date_text, '%Y-%m-%dT%H:%M:%SZ')
        WHEN 'Y-n-n n:n:n' THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S')
        WHEN 'Y-n-n' THEN try_strptime(date_text, '%Y-%m-%d') END AS moment
    FROM shapes
)
SELECT date_text, records,
       if(shape = 'n-n-Y', try_strptime(date_text, '%m-%d-%Y'), moment) AS month_first,
       if(shape = 'n-n-Y', try_strptime(date_text, '%d-%m-%Y'), moment) AS day_first
FROM year_first
