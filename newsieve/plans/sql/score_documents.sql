SELECT query_id, doc_id, matched_terms, score, rank
FROM hits
