-- The table "files" with each body's elements; null unless the body is an array of objects.
SELECT file_name, received_at, body,
       CASE WHEN len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) = len(items)
            THEN items END AS elements
FROM (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS items
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM files)
)
