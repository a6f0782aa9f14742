-- One row per record of the table "files".
SELECT file_name, generate_subscripts(elements, 1)::INT AS record_no, unnest(elements) AS record,
       received_at
FROM {{file_status}}
