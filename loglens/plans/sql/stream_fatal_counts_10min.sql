, ontime AS (
    SELECT p.* FROM parsed p WHERE p.n_tokens >= 8 AND p.local_ts IS NOT NULL AND p.received_at <= p.local_ts + INTERVAL 2 HOUR
)
SELECT time_bucket(INTERVAL 10 MINUTE, local_ts) AS window_start, count(*)::BIGINT AS n
FROM ontime WHERE level = 'FATAL' GROUP BY 1
