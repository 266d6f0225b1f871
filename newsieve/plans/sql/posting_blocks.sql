SELECT term, block_no, list(doc_id ORDER BY doc_id) AS doc_ids, list(tf ORDER BY doc_id) AS tfs, max(dph) AS max_score
FROM (SELECT *, ceil(row_number() OVER (PARTITION BY term ORDER BY doc_id) / 128)::INTEGER AS block_no FROM postings)
GROUP BY term, block_no
