SELECT term, doc_id, tf, doc_length, corpus_frequency, dph AS score
FROM postings SEMI JOIN query_terms USING (term)
