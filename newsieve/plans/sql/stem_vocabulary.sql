SELECT token, term, count(*) AS occurrences
FROM tokens LEFT JOIN stems USING (token)
WHERE kind = 'whole'
GROUP BY token, term
