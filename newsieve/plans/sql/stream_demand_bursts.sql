WITH arrivals AS (SELECT request_id, epoch_us(arrived_at) // 3600000000 AS hour FROM logged),
demand AS (
    SELECT term, hour, count(DISTINCT request_id) AS requests,
           coalesce(sum(count(DISTINCT request_id)) OVER day_before, 0) AS usual
    FROM arrivals JOIN terms ON kind = 'request' AND key = request_id
    GROUP BY term, hour
    WINDOW day_before AS (PARTITION BY term ORDER BY hour RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
),
-- A burst is what remains of a run of hours above their means from the first hour that opens one.
rises AS (
    SELECT *, hour - row_number() OVER (PARTITION BY term ORDER BY hour) AS run,
           requests >= 3 AND 24 * requests >= 2 * usual AND hour >= (SELECT min(hour) + 24 FROM arrivals) AS opens
    FROM demand
    WHERE 24 * requests > usual
)
SELECT term, to_timestamp(min(hour) * 3600) AS burst_start, count(*)::INTEGER AS hours,
       sum(requests)::BIGINT AS requests, max(requests) AS peak, max(hour) = (SELECT max(hour) FROM arrivals) AS ongoing
FROM (SELECT * FROM rises QUALIFY bool_or(opens) OVER (PARTITION BY term, run ORDER BY hour))
GROUP BY term, run
