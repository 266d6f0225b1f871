WITH known AS (SELECT DISTINCT term AS suggestion, corpus_frequency FROM postings),
missing AS (
    SELECT term, count(DISTINCT key) AS requests
    FROM terms ANTI JOIN known ON suggestion = term
    WHERE kind = 'request'
    GROUP BY term
)
SELECT term, requests, suggestion, levenshtein(term, suggestion)::INTEGER AS edits, corpus_frequency
FROM missing LEFT JOIN known ON levenshtein(term, suggestion) <= 2
QUALIFY row_number() OVER (PARTITION BY term ORDER BY edits, corpus_frequency DESC, suggestion) = 1
