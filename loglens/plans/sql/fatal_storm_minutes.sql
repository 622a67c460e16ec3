SELECT date_trunc('minute', local_ts) AS minute, count(DISTINCT node)::BIGINT AS nodes, count(*)::BIGINT AS n
FROM entries WHERE level = 'FATAL' AND local_ts IS NOT NULL GROUP BY 1 HAVING count(DISTINCT node) >= 5
