WITH RECURSIVE

-- Texts

bodies AS (
    SELECT *,
           coalesce([b.content FOR b IN contents IF b.subtype = 'paragraph' AND b.content IS NOT NULL], [])
               AS paragraphs,
           array_to_string(list_prepend(coalesce(title, ''), paragraphs[:5]), ' ') AS scored_text,
           concat_ws(' ', title, array_to_string([b.content FOR b IN contents], ' ')) AS whole_text
    FROM articles
),
blocks AS (
    SELECT doc_id, generate_subscripts(contents, 1) AS block_no, unnest(contents) AS block FROM articles
),
copies AS (
    SELECT doc_id,
           min(doc_id) OVER alike AS first_doc_id,
           count(*) OVER alike AS copies,
           first_value(coalesce(title, '')) OVER (alike ORDER BY doc_id) AS title
    FROM articles
    WINDOW alike AS (PARTITION BY id, CASE WHEN id IS NULL THEN doc_id END)
),
logged AS (SELECT DISTINCT * FROM search_log),
upserts AS (
    SELECT DISTINCT change_id, arrived_at,
           [b.content FOR b IN contents IF b.subtype = 'paragraph' AND b.content IS NOT NULL][:5] AS paragraphs,
           concat_ws(' ', title, array_to_string(paragraphs, ' ')) AS scored_text
    FROM article_changes
    WHERE op = 'upsert' AND id IS NOT NULL AND changed_at IS NOT NULL
),
texts AS (
    SELECT 'scored' AS kind, doc_id AS key, scored_text AS text FROM bodies
    UNION ALL SELECT 'title', doc_id, title FROM bodies
    UNION ALL SELECT 'whole', doc_id, whole_text FROM bodies
    UNION ALL SELECT 'query', query_id, query_text FROM query_lines
    UNION ALL SELECT 'request', request_id, query_text FROM logged
    UNION ALL SELECT 'upsert', change_id, scored_text FROM upserts
),
tokens AS (
    SELECT kind, key, generate_subscripts(found, 1) AS token_no, lower(unnest(found)) AS token
    FROM (SELECT *, regexp_extract_all(text, '[A-Za-z0-9]+') AS found FROM texts)
),

-- Porter's algorithm of 1980, a step at a time. A "y" that is a consonant is written "Y".

step_1a AS (
    SELECT token,
           regexp_replace(regexp_replace(token, '(^|[aeiouy])y', '\1Y', 'g'), '(ss)es$|(i)es$|([^s])s$', '\1\2\3') AS w
    FROM (SELECT DISTINCT token FROM tokens)
),
step_1b AS (
    SELECT token,
           CASE WHEN w LIKE '%eed' THEN regexp_replace(w, '([aeiouy][^aeiouy].*ee)d$', '\1')
                WHEN rest = w THEN w
                WHEN regexp_matches(rest, '(at|bl|iz)$|^[^aeiouy]+[aeiouy][^aeiouywxY]$') THEN rest || 'e'
                WHEN lower(rest[-1]) = rest[-2] AND regexp_matches(rest, '[^aeiouylsz]$') THEN rest[:-2]
                ELSE rest END AS w
    FROM (SELECT *, regexp_replace(w, '([aeiouy].*)(ed|ing)$', '\1') AS rest FROM step_1a)
),
step_1c AS (SELECT token, regexp_replace(w, '([aeiouy].*)[yY]$', '\1i') AS w FROM step_1b),
step_2 AS (
    SELECT token, CASE WHEN regexp_matches(rest, '[aeiouy][^aeiouy]') THEN concat(rest, rules[ending]) ELSE w END AS w
    FROM (
        SELECT *,
               MAP {'ational': 'ate', 'tional': 'tion', 'enci': 'ence', 'anci': 'ance', 'izer': 'ize', 'abli': 'able',
                    'alli': 'al', 'entli': 'ent', 'eli': 'e', 'ousli': 'ous', 'ization': 'ize', 'ation': 'ate',
                    'ator': 'ate', 'alism': 'al', 'iveness': 'ive', 'fulness': 'ful', 'ousness': 'ous', 'aliti': 'al',
                    'iviti': 'ive', 'biliti': 'ble'} AS rules,
               regexp_extract(w, '(' || array_to_string(map_keys(rules), '|') || ')$') AS ending,
               left(w, length(w) - length(ending)) AS rest
        FROM step_1c
    )
),
step_3 AS (
    SELECT token,
           regexp_replace(w, '([aeiouy][^aeiouy].*)(?:(ic)(?:ate|iti|al)|(al)ize|ative|ful|ness)$', '\1\2\3') AS w
    FROM step_2
),
step_4 AS (
    SELECT token, CASE WHEN regexp_matches(rest, '([aeiouy][^aeiouy].*){2}') THEN rest ELSE w END AS w
    FROM (
        SELECT *, regexp_replace(
            w, '(?:al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|([st])ion|ou|ism|ate|iti|ous|ive|ize)$', '\1'
        ) AS rest
        FROM step_3
    )
),
step_5a AS (
    SELECT token,
           CASE WHEN regexp_matches(w, '^[^aeiouy]+[aeiouy][^aeiouywxY]e$') THEN w
                ELSE regexp_replace(w, '([aeiouy][^aeiouy].*)e$', '\1') END AS w
    FROM step_4
),
step_5b AS (
    SELECT token, CASE WHEN w LIKE '%ll' AND regexp_matches(w, '([aeiouy][^aeiouy].*){2}') THEN w[:-2] ELSE w END AS w
    FROM step_5a
),
stems AS (
    SELECT token, CASE WHEN length(token) < 3 THEN token ELSE lower(w) END AS term
    FROM step_5b
    WHERE NOT regexp_matches(token, '^[a-z]$') AND token NOT IN (SELECT lower(trim(word, ' ')) FROM stopwords)
),

-- Terms and their statistics

terms AS (
    SELECT kind, key, row_number() OVER (PARTITION BY kind, key ORDER BY token_no)::INTEGER AS place, term
    FROM tokens JOIN stems USING (token)
),
lengths AS (
    SELECT doc_id,
           count(term) FILTER (kind = 'scored') AS doc_length,
           count(DISTINCT term) FILTER (kind = 'scored') AS distinct_terms,
           coalesce(sum(length(term) + 1) FILTER (kind = 'title'), 0)::BIGINT AS title_chars,
           coalesce(sum(length(term) + 1) FILTER (kind = 'whole'), 0)::BIGINT AS all_chars
    FROM articles LEFT JOIN terms ON key = doc_id
    GROUP BY doc_id
),
counted AS (
    SELECT term, key AS doc_id, count(*) AS tf, list(place ORDER BY place) AS positions,
           (sum(count(*)) OVER (PARTITION BY key))::BIGINT AS doc_length,
           (sum(count(*)) OVER (PARTITION BY term))::BIGINT AS corpus_frequency,
           count(*) OVER (PARTITION BY term) AS holding,
           (SELECT count(*) FROM articles) AS corpus_documents,
           (SELECT avg(doc_length) FROM lengths) AS average_length
    FROM terms
    WHERE kind = 'scored'
    GROUP BY term, key
),
postings AS (
    SELECT *,
           CASE WHEN tf < doc_length THEN tf / doc_length ELSE 0.99999 END AS f,
           (1 - f) ^ 2 / (tf + 1) * (tf * log2(tf * average_length / doc_length * corpus_documents / corpus_frequency)
                                     + 0.5 * log2(2 * pi() * tf * (1 - f))) AS dph,
           ln(1 + (corpus_documents - holding + 0.5) / (holding + 0.5))
               * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * doc_length / average_length)) AS bm25
    FROM counted
),
query_terms AS (
    SELECT key AS query_id, term, count(*) AS uses, sum(count(*)) OVER (PARTITION BY key) AS query_length
    FROM terms
    WHERE kind = 'query'
    GROUP BY key, term
),
loose_postings AS (
    SELECT asked.term, key AS doc_id, count(*) AS substring_tf, count(*) FILTER (terms.term = asked.term) AS exact_tf,
           list_sort(list(DISTINCT terms.term)) AS matched_terms
    FROM (SELECT DISTINCT term FROM query_terms) AS asked JOIN terms ON contains(terms.term, asked.term)
    WHERE kind = 'title'
    GROUP BY asked.term, key
),

-- Rankings

hits AS (
    SELECT *,
           row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id DESC) AS rank,
           row_number() OVER (PARTITION BY query_id ORDER BY round(bm25, 9) DESC, doc_id DESC) AS bm25_rank
    FROM (
        SELECT query_id, doc_id, count(*)::INTEGER AS matched_terms,
               sum(uses * dph / query_length) AS score, sum(uses * bm25) AS bm25
        FROM query_terms JOIN postings USING (term)
        GROUP BY query_id, doc_id
    )
),
full_order AS MATERIALIZED (
    SELECT query_id, doc_id, coalesce(hits.score, 0) AS score, rank IS NOT NULL AS hit, title,
           row_number() OVER (PARTITION BY query_id ORDER BY round(coalesce(hits.score, 0), 9) DESC, doc_id DESC)
               AS place
    FROM (SELECT query_id, unnest((SELECT list(doc_id) FROM articles)) AS doc_id FROM query_lines)
    JOIN copies USING (doc_id)
    LEFT JOIN hits USING (query_id, doc_id)
),

-- The redundancy filter, one place of the full order per step. DuckDB's edit distance counts bytes, so the letters of
-- the titles under comparison are first renamed to ASCII.

walk AS (
    SELECT query_id, 0::BIGINT AS place, []::VARCHAR[] AS kept, []::DOUBLE[] AS distances, NULL::INTEGER AS blocked_by
    FROM query_lines
    UNION ALL
    SELECT query_id, place, CASE WHEN blocked_by IS NULL THEN list_append(kept, title) ELSE kept END,
           distances, blocked_by
    FROM (
        SELECT walk.query_id, full_order.place, kept, title,
               array_to_string(list_distinct(string_split(array_to_string(list_append(kept, title), ''), '')), '')
                   AS used,
               array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS plain,
               [levenshtein(translate(title, used, plain), translate(other, used, plain))
                    / nullif(greatest(length(title), length(other)), 0) FOR other IN kept] AS measured,
               measured AS distances,
               list_position([distance < 0.5 FOR distance IN measured], true) AS blocked_by
        FROM walk JOIN full_order ON full_order.query_id = walk.query_id AND full_order.place = walk.place + 1
        WHERE length(kept) < 10
    )
),
results AS (
    SELECT query_id, length(kept)::INTEGER AS rank, doc_id, score, title
    FROM walk JOIN full_order USING (query_id, place)
    WHERE blocked_by IS NULL
),

-- Labels

grades AS (
    SELECT query_id, doc_id, max(grade) AS grade
    FROM judgments SEMI JOIN query_lines USING (query_id) SEMI JOIN articles USING (doc_id)
    WHERE grade BETWEEN 0 AND 3
    GROUP BY query_id, doc_id
)
