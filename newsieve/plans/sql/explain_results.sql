SELECT query_id, rank, doc_id, term, uses, coalesce(tf, 0) AS tf, coalesce(uses * dph / query_length, 0) AS share
FROM results JOIN query_terms USING (query_id) LEFT JOIN postings USING (term, doc_id)
