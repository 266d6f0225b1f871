SELECT doc_a, doc_b, distance, gap_ms::BIGINT AS gap_ms
FROM (
    SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, abs(a.published_date::HUGEINT - b.published_date) AS gap_ms,
           array_to_string(list_distinct(string_split(a.title || b.title, '')), '') AS used,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS plain,
           levenshtein(translate(a.title, used, plain), translate(b.title, used, plain))
               / greatest(length(a.title), length(b.title)) AS distance
    FROM articles AS a JOIN articles AS b USING (author)
    WHERE author <> '' AND a.title <> '' AND b.title <> '' AND a.doc_id < b.doc_id AND gap_ms <= 86400000
)
WHERE distance < 0.5
