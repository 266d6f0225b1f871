WITH listed AS (
    SELECT query_id, doc_id, CASE WHEN rank <= 100 THEN rank::INTEGER END AS dph_rank,
           CASE WHEN bm25_rank <= 100 THEN bm25_rank::INTEGER END AS bm25_rank
    FROM hits
    WHERE least(rank, bm25_rank) <= 100
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id DESC)::INTEGER AS rank,
       doc_id, score, dph_rank, bm25_rank
FROM (SELECT *, coalesce(1 / (60 + dph_rank), 0) + coalesce(1 / (60 + bm25_rank), 0) AS score FROM listed)
QUALIFY rank <= 10
