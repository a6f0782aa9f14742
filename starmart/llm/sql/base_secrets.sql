-- Each text's secrets of the three base kinds. A match ends after all gaps and matches up to it.
WITH rules (place, kind, pattern, measured, min_length) AS (
    VALUES
        (1, 'assign', '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)',
            '[:=] *["'']?(.+)', 6),
        (2, 'access', 'AKIA[A-Z0-9]+', '(.+)', 20),
        (3, 'hex', '[0-9a-f]+', '(.+)', 24)
),
texts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, text FROM documents),
matches AS (
    SELECT
        row_no, place, kind, measured, min_length,
        unnest(regexp_split_to_array(text, pattern)) AS gap,
        unnest(regexp_extract_all(text, pattern)) AS found,
        generate_subscripts(regexp_extract_all(text, pattern), 1) AS number
    FROM texts, rules
),
positioned AS MATERIALIZED (
    SELECT
        *,
        sum(length(gap) + length(found)) OVER (PARTITION BY row_no, kind ORDER BY number) AS stop,
        stop - length(found) AS start
    FROM matches
    QUALIFY length(found) >= min_length
),
spans AS (SELECT * FROM positioned WHERE length(regexp_extract(found, measured, 1)) >= min_length)
SELECT
    doc_id,
    count(*) FILTER (kind = 'assign') AS n_assign,
    count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, place), ''))
        AS base_sha256
FROM texts LEFT JOIN spans USING (row_no)
GROUP BY row_no, doc_id
