SELECT DISTINCT term, corpus_frequency, holding AS documents, corpus_documents, average_length
FROM postings
