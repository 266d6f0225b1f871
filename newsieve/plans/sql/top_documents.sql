SELECT query_id, place::INTEGER AS rank, doc_id, score, hit
FROM full_order
WHERE place <= 10
