WITH keyed AS (
    SELECT request_id, arrived_at, string_agg(term, ' ' ORDER BY term) AS query_key, count(DISTINCT term) AS needed
    FROM logged JOIN terms ON kind = 'request' AND key = request_id
    GROUP BY request_id, arrived_at
),
wanted AS (SELECT DISTINCT query_key, needed, unnest(string_split(query_key, ' ')) AS term FROM keyed),
holders AS (
    SELECT query_key, kind, key
    FROM wanted JOIN terms USING (term)
    WHERE kind IN ('scored', 'upsert')
    GROUP BY query_key, needed, kind, key
    HAVING count(DISTINCT term) = needed
),
answered AS (SELECT query_key FROM holders WHERE kind = 'scored' GROUP BY query_key HAVING count(*) >= 10),
offers AS (SELECT query_key, change_id, arrived_at FROM holders JOIN upserts ON kind = 'upsert' AND key = change_id)
SELECT request_id, keyed.query_key,
       coalesce(list(change_id ORDER BY change_id) FILTER (change_id IS NOT NULL), []) AS change_ids,
       min(offers.arrived_at) AS answered_at
FROM keyed
ANTI JOIN answered USING (query_key)
LEFT JOIN offers ON offers.query_key = keyed.query_key
                AND epoch_us(offers.arrived_at) - epoch_us(keyed.arrived_at) BETWEEN 0 AND 86400000000
GROUP BY request_id, keyed.query_key
