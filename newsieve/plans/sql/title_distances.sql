SELECT query_id, rank_a, rank_b, edits, distance, coalesce(distance < 0.5, false) AS redundant
FROM (
    SELECT query_id, a.place::INTEGER AS rank_a, b.place::INTEGER AS rank_b,
           array_to_string(list_distinct(string_split(a.title || b.title, '')), '') AS used,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS plain,
           levenshtein(translate(a.title, used, plain), translate(b.title, used, plain))::INTEGER AS edits,
           edits / nullif(greatest(length(a.title), length(b.title)), 0) AS distance
    FROM full_order AS a JOIN full_order AS b USING (query_id)
    WHERE a.place < 10 AND b.place <= 10 AND a.place < b.place
)
