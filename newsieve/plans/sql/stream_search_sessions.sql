WITH asked AS (
    SELECT user_id, requested_at, request_id, coalesce(list_sort(list_distinct(list(term))), []) AS words
    FROM logged LEFT JOIN terms ON kind = 'request' AND key = request_id
    WHERE user_id IS NOT NULL AND requested_at IS NOT NULL
    GROUP BY user_id, requested_at, request_id
),
compared AS (
    SELECT *, coalesce(epoch_us(requested_at) - epoch_us(lag(requested_at) OVER in_turn) > 1800000000, true) AS opens,
           lag(words) OVER in_turn AS earlier_words
    FROM asked
    WINDOW in_turn AS (PARTITION BY user_id ORDER BY requested_at, request_id)
)
SELECT user_id, min(requested_at) AS session_start, max(requested_at) AS session_end, count(*) AS requests,
       count(*) FILTER (NOT opens AND words <> earlier_words AND list_has_any(words, earlier_words)) AS rewordings
FROM (SELECT *, count_if(opens) OVER (PARTITION BY user_id ORDER BY requested_at, request_id) AS visit FROM compared)
GROUP BY user_id, visit
