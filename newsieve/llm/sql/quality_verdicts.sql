WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, lang, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT row_no, start, list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS start FROM split)
),
repeated_windows AS (
    SELECT row_no, start FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY row_no, five) > 1
),
covered AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, unnest(range(start, start + 5)) AS place FROM repeated_windows)
    GROUP BY row_no
),
stop AS (
    SELECT flatten([[word, upper(word[1]) || word[2:]] FOR word IN regexp_extract_all('
        als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
        a and are as at be by for from have in is it of on that the this to was with
        al con de del el en es la las lo los no para por que se su un una y
        au avec dans de des du en est et la le les par pas pour que qui sur un une', '\S+')]) AS stop_words
),
measured AS (
    SELECT doc_id, lang, words, lines, stop_words, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered.n, 0) AS n_repeat_words
    FROM split LEFT JOIN covered USING (row_no), stop
),
judged AS (
    SELECT *, [name FOR name IN [
        CASE WHEN n_words < 10 THEN 'too_short' END,
        CASE WHEN n_repeat_words > 0.2 * n_words THEN 'repeated_passages' END,
        CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 15 * n_words THEN 'word_length' END,
        CASE WHEN n_symbols > 0.1 * n_words THEN 'symbols' END,
        CASE WHEN len([w FOR w IN words IF NOT regexp_matches(w, '\pL')]) > 0.5 * n_words THEN 'few_letters' END,
        CASE WHEN len([w FOR w IN words IF regexp_full_match(w, '\PL*\p{Lu}\P{Ll}*')]) > 0.6 * n_words THEN 'shouting' END,
        CASE WHEN len([two FOR two IN list_zip(words, words[2:]) IF two[1] = two[2]]) > 0.3 * n_words THEN 'stutter' END,
        CASE WHEN n_words >= 50 AND lang IN ('de', 'en', 'es', 'fr')
              AND len([w FOR w IN words IF list_contains(stop_words, w)]) < 0.02 * n_words THEN 'no_stop_words' END,
        CASE WHEN n_dup_lines > 0.5 * len(lines) THEN 'repeated_lines' END,
        CASE WHEN n_words >= 50 AND len([l FOR l IN lines IF regexp_matches(l, '^[\s\v]*[-*•‣◦][\s\v]')]) > 0.9 * len(lines)
             THEN 'bullet_lines' END,
        CASE WHEN n_words >= 50 AND len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)$')]) > 0.3 * len(lines)
             THEN 'unfinished_lines' END
    ] IF name IS NOT NULL] AS failed
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR n_repeat_words > 0.2 * n_words AS base_failed, len(failed) = 0 AS kept,
       array_to_string(failed, ',') AS failed_rules
FROM judged
