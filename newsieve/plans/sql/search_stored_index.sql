SELECT query_id, rank::INTEGER AS rank, doc_id, score, title, count(*) OVER (PARTITION BY query_id) AS total_hits
FROM hits JOIN copies USING (doc_id)
QUALIFY rank <= 100
