SELECT query_id, rank, doc_id, score, title
FROM results
