-- Each document's group of near copies, from every pair of texts that share a shingle.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT
        row_no, concat_ws(' ', word, lead(word) OVER onwards, lead(word, 2) OVER onwards) AS shingle
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onwards AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place = 1 OR lead(word, 2) OVER onwards IS NOT NULL
),
sized AS (SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT one.row_no, other.row_no AS partner
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
),
reached (row_no, reached_id) AS (
    SELECT row_no, doc_id FROM texts
    UNION
    SELECT partner, reached_id FROM reached JOIN links USING (row_no)
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.row_no = texts.row_no) AS n_shingles,
    (SELECT min(reached_id) FROM reached WHERE reached.row_no = texts.row_no) AS component_id
FROM texts
