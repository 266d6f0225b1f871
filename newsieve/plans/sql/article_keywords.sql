SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(dph, 9) DESC, term)::INTEGER AS rank,
       term, dph AS score
FROM postings
QUALIFY rank <= 5
