WITH body_terms AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS body_length,
           sum(count(*)) OVER (PARTITION BY term) AS frequency, sum(count(*)) OVER () AS total_length
    FROM (
        SELECT doc_id, lower(unnest(regexp_extract_all(array_to_string(paragraphs, ' '), '[A-Za-z0-9]+'))) AS token
        FROM bodies
    )
    JOIN stems USING (token)
    GROUP BY doc_id, term
),
shares AS (
    SELECT copies.doc_id, place, terms.term, tf, if(tf < body_length, tf / body_length, 0.99999) AS f,
           (1 - f) ^ 2 / (tf + 1) * (tf * log2(tf * total_length / body_length / frequency)
                                     + 0.5 * log2(2 * pi() * tf * (1 - f))) AS dph
    FROM copies
    JOIN terms ON kind = 'title' AND key = first_doc_id
    LEFT JOIN body_terms ON body_terms.doc_id = copies.doc_id AND body_terms.term = terms.term
),
fits AS (
    SELECT doc_id, list(term ORDER BY place) AS asked, list(DISTINCT term) FILTER (tf IS NULL) AS missing,
           avg(coalesce(dph, 0)) AS fit
    FROM shares
    GROUP BY doc_id
),
distances AS (
    SELECT doc_id, coalesce(articles.title, '') AS own,
           array_to_string(list_distinct(string_split(copies.title || own, '')), '') AS used,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS plain,
           levenshtein(translate(copies.title, used, plain), translate(own, used, plain))
               / nullif(greatest(length(copies.title), length(own)), 0) AS distance
    FROM articles JOIN copies USING (doc_id)
)
SELECT doc_id, coalesce(asked, []) AS title_terms, coalesce(list_sort(missing), []) AS missing_terms, fit, distance
FROM distances LEFT JOIN fits USING (doc_id)
