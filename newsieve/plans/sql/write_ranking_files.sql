SELECT concat_ws('.', 'result', label, nullif(query_id, owner), 'documentranking') AS file_name,
       regexp_replace(query_text, '[\r\n]', ' ', 'g') AS header,
       rank, doc_id, score, regexp_replace(title, '[\r\n]', ' ', 'g') AS title
FROM (
    SELECT *, min(query_id) OVER (PARTITION BY label) AS owner
    FROM (SELECT *, left(regexp_replace(query_text, '[^A-Za-z0-9-]', '_', 'g'), 100) AS label FROM query_lines)
)
JOIN results USING (query_id)
