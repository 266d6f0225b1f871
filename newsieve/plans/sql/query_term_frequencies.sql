SELECT term, query_uses,
       (SELECT coalesce(sum(tf), 0) FROM postings WHERE postings.term = asked.term)::BIGINT AS corpus_frequency,
       (SELECT count(*) FROM postings WHERE postings.term = asked.term) AS documents,
       (SELECT coalesce(sum(substring_tf), 0) FROM loose_postings WHERE loose_postings.term = asked.term)::BIGINT
           * query_uses AS observed_frequency
FROM (SELECT term, sum(uses)::BIGINT AS query_uses FROM query_terms GROUP BY term) AS asked
