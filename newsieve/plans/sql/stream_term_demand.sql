SELECT to_timestamp(epoch_us(requested_at) // 3600000000 * 3600) AS hour_start, term,
       count(DISTINCT request_id) AS requests, count(DISTINCT user_id) AS users
FROM logged JOIN terms ON kind = 'request' AND key = request_id
WHERE abs(epoch_us(arrived_at) - epoch_us(requested_at)) <= 3600000000
GROUP BY hour_start, term
