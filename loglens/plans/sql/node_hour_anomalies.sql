, counts AS (
    SELECT node, date_trunc('hour', local_ts) AS hour_start, count(*)::BIGINT AS n
    FROM entries WHERE local_ts IS NOT NULL GROUP BY 1, 2
), stats AS (
    SELECT node, count(*) AS hours, avg(n) AS mean, stddev_pop(n) AS sd FROM counts GROUP BY node
)
SELECT c.node, c.hour_start, c.n, (c.n - s.mean) / s.sd AS z
FROM counts c JOIN stats s USING (node)
WHERE s.hours >= 24 AND s.sd > 0 AND (c.n - s.mean) / s.sd >= 3
