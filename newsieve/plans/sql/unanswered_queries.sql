WITH keyed AS (
    SELECT request_id, user_id, string_agg(term, ' ' ORDER BY term) AS query_key
    FROM logged JOIN terms ON kind = 'request' AND key = request_id
    GROUP BY request_id, user_id
),
wanted AS (SELECT DISTINCT query_key, unnest(string_split(query_key, ' ')) AS term FROM keyed),
needs AS (
    SELECT query_key, count(*) AS needed,
           coalesce(list(term ORDER BY term) FILTER (term NOT IN (SELECT term FROM postings)), []) AS unknown_terms
    FROM wanted
    GROUP BY query_key
),
held AS (SELECT query_key, count(*) AS needed FROM wanted JOIN postings USING (term) GROUP BY query_key, doc_id)
SELECT query_key,
       CASE length(unknown_terms) WHEN 0 THEN 'never_together' WHEN needed THEN 'no_hits'
            ELSE 'unknown_term' END AS reason,
       unknown_terms, count(*) AS requests, count(DISTINCT user_id) AS users
FROM keyed JOIN needs USING (query_key) ANTI JOIN held USING (query_key, needed)
GROUP BY query_key, needed, unknown_terms
