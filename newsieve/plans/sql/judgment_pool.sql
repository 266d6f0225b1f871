SELECT query_id, doc_id, CASE WHEN bm25_rank > 20 THEN 'dph' WHEN rank > 20 THEN 'bm25' ELSE 'both' END AS found_by,
       least(rank, bm25_rank)::INTEGER AS best_rank, title
FROM hits JOIN copies USING (doc_id) ANTI JOIN grades USING (query_id, doc_id)
WHERE least(rank, bm25_rank) <= 20
