WITH keyed AS (
    SELECT row_number() OVER (ORDER BY arrived_at, request_id) AS turn, string_agg(term, ' ' ORDER BY term) AS query_key
    FROM logged JOIN terms ON kind = 'request' AND key = request_id
    GROUP BY request_id, arrived_at
),
linked AS (SELECT *, lag(turn) OVER (PARTITION BY query_key ORDER BY turn) AS previous FROM keyed),
reuses AS (
    SELECT count(DISTINCT since.query_key) AS distance
    FROM linked LEFT JOIN keyed AS since ON since.turn > linked.previous AND since.turn < linked.turn
    WHERE linked.previous IS NOT NULL
    GROUP BY linked.turn
),
sizes AS (SELECT count(*) AS requests, count(DISTINCT query_key) AS keys FROM keyed)
SELECT capacity, count(distance) AS served, requests - count(distance) AS missed,
       count(distance) / requests AS served_share
FROM (SELECT *, 1::BIGINT << unnest(range(62)) AS capacity FROM sizes) LEFT JOIN reuses ON distance < capacity
WHERE capacity < 2 * keys
GROUP BY capacity, requests
