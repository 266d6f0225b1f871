WITH frequencies AS (SELECT DISTINCT term, corpus_frequency FROM postings),
pairs AS (
    SELECT a.term AS first_term, b.term AS second_term, count(*) AS occurrences, count(DISTINCT a.key) AS documents
    FROM terms AS a JOIN terms AS b ON a.kind = b.kind AND a.key = b.key AND a.place + 1 = b.place
    WHERE a.kind = 'scored'
    GROUP BY a.term, b.term
    HAVING count(*) >= 5
)
SELECT pairs.*, log2(occurrences * (SELECT sum(tf) FROM postings) / (a.corpus_frequency * b.corpus_frequency)) AS pmi
FROM pairs JOIN frequencies AS a ON a.term = first_term JOIN frequencies AS b ON b.term = second_term
