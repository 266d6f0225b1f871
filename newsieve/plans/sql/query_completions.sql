WITH typed AS (
    SELECT user_id, string_agg(token, ' ' ORDER BY token_no) AS phrase
    FROM logged JOIN tokens ON kind = 'request' AND key = request_id
    WHERE user_id IS NOT NULL
      AND request_id IN (SELECT key FROM terms SEMI JOIN postings USING (term) WHERE kind = 'request')
    GROUP BY request_id, user_id
),
offers AS (
    SELECT *, left(phrase, unnest(generate_series(1, length(phrase)))) AS prefix
    FROM (SELECT phrase, count(DISTINCT user_id) AS users FROM typed GROUP BY phrase)
)
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY users DESC, phrase)::INTEGER AS rank, phrase, users
FROM offers
QUALIFY rank <= 5
