-- Each text's counts, and what is left of it without the lines that recur across its source.
WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        dense_rank() OVER (ORDER BY doc_id, text, source) AS document,
        dense_rank() OVER (ORDER BY source) AS host,
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
lines AS (
    SELECT
        *,
        regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
        lower(regexp_replace(array_to_string(words, ' '), '[0-9]+', '0', 'g')) AS normalised
    FROM (SELECT row_no, document, host, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE len(words) > 0
),
frequencies AS (
    SELECT host, normalised, count(DISTINCT document) > 10 AS frequent
    FROM lines
    GROUP BY host, normalised
),
line_counts AS (
    SELECT
        row_no,
        count(*) - count(DISTINCT line) AS repeated_lines,
        count(*) FILTER (frequent) AS removed_lines,
        sum(len(words)) FILTER (frequent) AS removed_words
    FROM lines JOIN frequencies USING (host, normalised)
    GROUP BY row_no
),
windows AS (
    SELECT row_no, place, [word, lead(word) OVER onwards, lead(word, 2) OVER onwards] AS phrase
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onwards AS (PARTITION BY row_no ORDER BY place)
),
repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS repeated_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1),
        unnest([0, 1, 2]) AS steps (step)
    GROUP BY row_no
),
judged AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(repeated_lines, 0) AS n_dup_lines,
        coalesce(repeated_words, 0) AS n_repeat_words,
        coalesce(removed_lines, 0) AS n_removed_lines,
        coalesce(removed_words, 0)::BIGINT AS n_removed_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        n_removed_lines > 0 AND n_words - n_removed_words < greatest(20, n_words / 2) AS depleted
    FROM texts LEFT JOIN line_counts USING (row_no) LEFT JOIN repeats USING (row_no)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT (base_failed OR depleted) AS kept, n_removed_lines, n_removed_words, depleted
FROM judged
