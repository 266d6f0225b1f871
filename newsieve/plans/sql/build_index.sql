SELECT term, doc_id, tf, positions, doc_length
FROM postings
