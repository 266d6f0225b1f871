SELECT *, [length(list_filter(terms, lambda other: other = term))::INTEGER FOR term IN terms] AS term_counts
FROM (
    SELECT query_id, query_text, coalesce(list(term ORDER BY place) FILTER (term IS NOT NULL), []) AS terms
    FROM query_lines LEFT JOIN terms ON kind = 'query' AND key = query_id
    GROUP BY query_id, query_text
)
