SELECT walk.query_id, full_order.doc_id, place, results.doc_id AS kept_doc_id, distances[blocked_by] AS distance
FROM walk JOIN full_order USING (query_id, place)
JOIN results ON results.query_id = walk.query_id AND results.rank = blocked_by
