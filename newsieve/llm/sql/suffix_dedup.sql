-- Texts are spelt in hexadecimal, so that two characters are one byte.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, hex(encode(coalesce(text, '')))::BLOB AS digits,
           strlen(coalesce(text, '')) AS n_bytes
    FROM documents
),
suffixes AS (
    SELECT row_no, doc_id, unnest(range(n_bytes)) AS place,
           unnest([decode(digits[2 * i + 1:2 * i + 100]) FOR i IN range(n_bytes)]) AS head
    FROM texts
),
repeats AS (
    SELECT row_no, place, head[1:2] AS byte,
           coalesce(length(head) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY head), false) AS is_repeat
    FROM suffixes
),
bytes AS (
    SELECT row_no, place, byte,
           bool_or(is_repeat) OVER (along ROWS 49 PRECEDING) AS removed,
           is_repeat AND count_if(is_repeat) OVER (along ROWS 50 PRECEDING) = 1 AS opens_span
    FROM repeats
    WINDOW along AS (PARTITION BY row_no ORDER BY place)
)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens_span) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN bytes USING (row_no)
GROUP BY row_no, doc_id, n_bytes
