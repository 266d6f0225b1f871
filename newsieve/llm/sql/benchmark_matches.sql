WITH texts AS (
    SELECT 'document' AS kind, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', row_number() OVER (), item_id, text FROM benchmark
),
counted AS MATERIALIZED (
    SELECT kind, row_no, id, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY kind, row_no))::BIGINT AS n
    FROM (
        SELECT kind, row_no, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY kind, row_no, id, term
),
postings AS (SELECT *, count(*) OVER (PARTITION BY term) AS df FROM counted WHERE kind = 'document'),
corpus AS (SELECT count(DISTINCT row_no) AS documents, sum(tf)::BIGINT AS total_length FROM postings),
scores AS (
    SELECT item.row_no AS item_no, item.id AS item_id, postings.id AS doc_id,
           sum(floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT * (
               1000000000 * postings.tf
               // (1000 * postings.tf + 20 * (50 + 50 * postings.n * documents // total_length))
           ))::BIGINT AS score
    FROM counted AS item JOIN postings USING (term), corpus
    WHERE item.kind = 'item'
    GROUP BY item.row_no, item.id, postings.row_no, postings.id
)
SELECT item_id, row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
