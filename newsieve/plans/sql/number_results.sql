SELECT query_id, rank, doc_id, corpus_position,
       (turn - 1) * (SELECT count(*) FROM articles) + corpus_position AS result_no
FROM results
JOIN (SELECT doc_id, row_number() OVER (ORDER BY doc_id) AS corpus_position FROM articles) USING (doc_id)
JOIN (SELECT query_id, row_number() OVER (ORDER BY query_id) AS turn FROM query_lines) USING (query_id)
