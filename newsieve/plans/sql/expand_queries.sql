WITH weighed AS (
    SELECT query_id, term, corpus_frequency / corpus_documents AS p, sum(tf) * log2((1 + p) / p) + log2(1 + p) AS weight
    FROM hits JOIN postings USING (doc_id)
    WHERE rank <= 3
    GROUP BY query_id, term, corpus_frequency, corpus_documents
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(weight, 9) DESC, term)::INTEGER AS rank,
       term, weight, uses IS NOT NULL AS in_query
FROM weighed LEFT JOIN query_terms USING (query_id, term)
QUALIFY rank <= 10
