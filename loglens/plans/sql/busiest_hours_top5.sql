SELECT hour(local_ts)::INT AS hour, count(*)::BIGINT AS n FROM entries
WHERE local_ts IS NOT NULL GROUP BY 1 ORDER BY n DESC, hour ASC LIMIT 5
