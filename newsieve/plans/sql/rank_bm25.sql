SELECT query_id, bm25_rank::INTEGER AS rank, doc_id, bm25 AS score
FROM hits
WHERE bm25_rank <= 100
