SELECT doc_id, first_doc_id, copies, title
FROM copies
