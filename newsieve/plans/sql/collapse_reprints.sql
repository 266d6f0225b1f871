WITH RECURSIVE titles AS (SELECT title, min(doc_id) AS first FROM articles WHERE title <> '' GROUP BY title),
near AS MATERIALIZED (
    SELECT own, other, distance
    FROM (
        SELECT a.first AS own, b.first AS other,
               array_to_string(list_distinct(string_split(a.title || b.title, '')), '') AS used,
               array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS plain,
               levenshtein(translate(a.title, used, plain), translate(b.title, used, plain))
                   / greatest(length(a.title), length(b.title)) AS distance
        FROM titles AS a
        JOIN titles AS b ON 5 * length(a.title) > 4 * length(b.title) AND 5 * length(b.title) > 4 * length(a.title)
    )
    WHERE distance < 0.2
),
contested AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY own) AS turn, own, list(other) AS earlier
    FROM near
    WHERE other < own
    GROUP BY own
),
thinning AS (
    SELECT 0::BIGINT AS turn, []::BIGINT[] AS dropped
    UNION ALL
    SELECT contested.turn, if(list_has_all(dropped, earlier), dropped, list_append(dropped, own))
    FROM thinning JOIN contested ON contested.turn = thinning.turn + 1
),
fates AS (
    SELECT own AS first, min(other) FILTER (kept) AS keeper, arg_min(distance, other) FILTER (kept) AS away,
           count(*) - 1 AS others
    FROM (SELECT *, other NOT IN (SELECT unnest(dropped) FROM thinning) AS kept FROM near)
    GROUP BY own
)
SELECT doc_id, coalesce(keeper, doc_id) AS kept_doc_id, if(keeper <> doc_id, away, NULL) AS distance,
       coalesce(others, 0) AS near_titles
FROM articles LEFT JOIN titles USING (title) LEFT JOIN fates USING (first)
