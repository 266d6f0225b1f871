SELECT grouping(source, type, month)::INTEGER AS level, source, type, month, count(*) AS documents,
       count(DISTINCT id) AS distinct_ids, count(DISTINCT author) AS distinct_authors, sum(doc_length)::BIGINT AS terms,
       count(*) FILTER (doc_length = 0) AS unsearchable, count(*) FILTER (title_chars = 0) AS unsearchable_titles
FROM (
    SELECT *, CASE WHEN published_date BETWEEN -62135596800000 AND 253402300799999
                   THEN strftime(epoch_ms(published_date), '%Y-%m') END AS month
    FROM articles JOIN lengths USING (doc_id)
)
GROUP BY CUBE (source, type, month)
HAVING count(*) > 0
