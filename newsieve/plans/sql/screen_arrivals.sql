WITH arrivals AS (
    SELECT DISTINCT change_id, id, title
    FROM article_changes
    WHERE op = 'upsert' AND id IS NOT NULL AND changed_at IS NOT NULL
),
nearest AS (
    SELECT change_id, doc_id, distance
    FROM (
        SELECT change_id, doc_id,
               array_to_string(list_distinct(string_split(a.title || b.title, '')), '') AS used,
               array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS plain,
               levenshtein(translate(a.title, used, plain), translate(b.title, used, plain))
                   / greatest(length(a.title), length(b.title)) AS distance
        FROM arrivals AS a
        JOIN articles AS b ON 5 * length(a.title) > 4 * length(b.title) AND 5 * length(b.title) > 4 * length(a.title)
        WHERE a.id IS DISTINCT FROM b.id
    )
    WHERE distance < 0.2
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY distance, doc_id) = 1
)
SELECT change_id, id, title, doc_id, distance FROM arrivals LEFT JOIN nearest USING (change_id)
