WITH ideals AS (
    SELECT query_id, count(*) AS relevant, sum(grade / log2(place + 1)) FILTER (place <= 10) AS ideal_gain
    FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY grade DESC) AS place FROM grades WHERE grade > 0)
    GROUP BY query_id
)
SELECT query_id, coalesce(ideals.relevant, 0) AS relevant, count(grade)::INTEGER AS graded_results,
       count(*) FILTER (grade > 0) / 10 AS precision_10,
       coalesce(1 / min(rank) FILTER (grade > 0), 0) AS reciprocal_rank,
       coalesce(sum(grade / log2(rank + 1)), 0) / ideal_gain AS ndcg_10
FROM query_lines
LEFT JOIN ideals USING (query_id)
LEFT JOIN (SELECT * FROM results JOIN grades USING (query_id, doc_id)) USING (query_id)
GROUP BY query_id, ideals.relevant, ideal_gain
