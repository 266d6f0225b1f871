SELECT 'standard' AS profile, count(*) AS documents, coalesce(sum(doc_length), 0)::BIGINT AS total_length,
       avg(doc_length) AS average_length
FROM lengths
UNION ALL
SELECT 'observed', 2 * count(*), coalesce(sum(all_chars), 0)::BIGINT, floor(avg(all_chars))
FROM lengths
