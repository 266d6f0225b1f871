-- How well the title shown for each article fits its own body: the title acts as a query on the paragraphs.
--
-- An id or a term can be on a third of all rows. So each is looked up once per lane, a hash of the document, and the
-- rows then join on key and lane together.

-- table: bodies
SELECT doc_id, id, coalesce(title, '') AS own_title, pmod(hash(doc_id), 1024) AS lane,
       text_terms(concat_ws(' ', paragraphs(contents.subtype, contents.content))) AS body
FROM {articles}

-- table: headlines
WITH repeated AS (
    SELECT id, min_by(own_title, doc_id) AS first_title, collect_set(lane) AS lanes
    FROM {bodies}
    WHERE id IS NOT NULL
    GROUP BY id
    HAVING count(*) > 1
),
shown AS (
    SELECT doc_id, lane, body, own_title, coalesce(first_title, own_title) AS title
    FROM {bodies} LEFT JOIN (SELECT id, explode(lanes) AS lane, first_title FROM repeated) USING (id, lane)
),
analysed AS (
    SELECT doc_id, lane, body, text_terms(title) AS title_terms, title_distance(title, own_title) AS distance
    FROM shown
)
SELECT doc_id, lane, title_terms, distance, size(body) AS doc_length,
       filter(body, term -> array_contains(title_terms, term)) AS echoes
FROM analysed

-- table: audit
WITH asked AS (
    SELECT doc_id, lane, doc_length, term, tf / size(title_terms) AS weight,
           size(echoes) - size(array_remove(echoes, term)) AS in_body,
           (SELECT avg(doc_length) FROM {headlines}) AS average_length, (SELECT count(*) FROM {headlines}) AS documents
    FROM {headlines}, LATERAL term_counts(title_terms)
),
frequencies AS (
    SELECT term, sum(tf) AS corpus_frequency FROM {bodies}, LATERAL term_counts(body) GROUP BY term
),
by_lane AS (
    SELECT term, lane, corpus_frequency
    FROM (SELECT DISTINCT explode(echoes) AS term, lane FROM {headlines}) JOIN frequencies USING (term)
),
shares AS (
    SELECT doc_id, if(in_body = 0, term, NULL) AS missing,
           weight * dph(in_body, doc_length, average_length, documents, corpus_frequency) AS share
    FROM asked LEFT JOIN by_lane USING (term, lane)
),
fits AS (SELECT doc_id, sort_array(collect_list(missing)) AS missing, sum(share) AS fit FROM shares GROUP BY doc_id)
SELECT doc_id, title_terms, coalesce(missing, array()) AS missing_terms, fit, distance
FROM {headlines} LEFT JOIN fits USING (doc_id)
