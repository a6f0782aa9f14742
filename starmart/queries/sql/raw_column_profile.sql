WITH cells AS (
    SELECT 'sales_raw' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers_raw', * FROM (SELECT COLUMNS(*)::VARCHAR FROM customers_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'sales_raw' AS table_name, column_name, column_type FROM (DESCRIBE sales_raw)
    UNION ALL SELECT 'customers_raw', column_name, column_type FROM (DESCRIBE customers_raw)
)
SELECT table_name, column_name, count(cells.column_name) AS total_rows,
       total_rows - count(cell) AS null_rows, count(DISTINCT cell) AS distinct_values,
       if(column_type = 'VARCHAR', count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_rows,
       if(column_type = 'VARCHAR', max(length(cell))::INT, NULL) AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
