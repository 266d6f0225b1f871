SELECT term, doc_id, substring_tf, exact_tf, matched_terms
FROM loose_postings
