-- What an archive holds for each page: of equal payloads, the greatest id is the response.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex
    FROM pages
),
ranked AS (
    SELECT *, row_number() OVER copies AS place, first_value(page_id) OVER copies AS original
    FROM payloads
    WINDOW copies AS (PARTITION BY hex ORDER BY page_id DESC NULLS LAST)
)
SELECT
    page_id,
    payload_bytes,
    -- Five hexadecimal digits are four of base 32.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(hex, 1 + 5 * (digit // 4), 5))::BIGINT >> (15 - 5 * (digit % 4))) & 31)
        ]
        FOR digit IN range(32)
    ], '') AS payload_digest,
    CASE WHEN place = 1 THEN 'response' ELSE 'revisit' END AS record_type,
    CASE WHEN place > 1 THEN original END AS refers_to,
    3 AS n_records
FROM ranked
