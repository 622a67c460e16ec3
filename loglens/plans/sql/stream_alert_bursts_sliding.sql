, ontime AS (
    SELECT p.* FROM parsed p WHERE p.n_tokens >= 8 AND p.local_ts IS NOT NULL AND p.alert_flag <> '-'
      AND p.received_at <= p.local_ts + INTERVAL 2 HOUR
), starts AS (
    SELECT node, unnest(range(0, 5)) AS k, date_trunc('minute', local_ts) AS m FROM ontime
)
SELECT m - to_minutes(k) AS window_start, node, count(*)::BIGINT AS n
FROM starts GROUP BY 1, 2 HAVING count(*) >= 3
