SELECT load_day, outcome, count(*) AS row_count
FROM (
    SELECT insert_date::DATE AS load_day,
           unnest(string_split(if(dq_errors = '', 'Valid', dq_errors), '; ')) AS outcome
    FROM {{sales_validation}}
)
GROUP BY 1, 2
