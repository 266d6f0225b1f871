SELECT doc_id, doc_length AS terms, distinct_terms, title_chars, all_chars
FROM lengths
