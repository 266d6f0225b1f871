WITH dated AS (
    SELECT doc_id, strftime(epoch_ms(published_date), '%Y-%m') AS month
    FROM articles
    WHERE published_date BETWEEN -62135596800000 AND 253402300799999
),
lifts AS (
    SELECT month, term, count(*) AS documents,
           count(*) * (SELECT count(*) FROM dated) / (month_documents * sum(count(*)) OVER (PARTITION BY term)) AS lift
    FROM (SELECT *, count(*) OVER (PARTITION BY month) AS month_documents FROM dated) JOIN postings USING (doc_id)
    GROUP BY month, month_documents, term
)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY round(score, 9) DESC, term)::INTEGER AS rank,
       term, documents, score
FROM (SELECT *, documents * log2(lift) AS score FROM lifts WHERE documents >= 2 AND lift > 1)
QUALIFY rank <= 10
