SELECT query_id, facet, facet_value, count(*) AS hits, arg_min(doc_id, rank) AS best_doc_id
FROM hits JOIN (
    SELECT doc_id, unnest(['source', 'type', 'author']) AS facet,
           unnest([coalesce(source, ''), coalesce(type, ''), coalesce(author, '')]) AS facet_value
    FROM articles
) USING (doc_id)
GROUP BY query_id, facet, facet_value
