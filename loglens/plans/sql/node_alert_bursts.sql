, alerts AS (
    SELECT line_id, node, local_ts FROM entries WHERE alert_flag <> '-' AND local_ts IS NOT NULL
), starts AS (
    SELECT *, CASE WHEN lag(local_ts) OVER w IS NULL OR local_ts > lag(local_ts) OVER w + INTERVAL 60 SECOND
                   THEN 1 ELSE 0 END AS st
    FROM alerts WINDOW w AS (PARTITION BY node ORDER BY local_ts, line_id)
), numbered AS (
    SELECT *, sum(st) OVER (PARTITION BY node ORDER BY local_ts, line_id ROWS UNBOUNDED PRECEDING) AS burst
    FROM starts
)
SELECT node, min(local_ts) AS burst_start, max(local_ts) AS burst_end, count(*)::BIGINT AS n
FROM numbered GROUP BY node, burst
