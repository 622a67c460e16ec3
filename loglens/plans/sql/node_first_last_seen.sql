SELECT node, min(local_ts) AS first_ts, max(local_ts) AS last_ts, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE level = 'FATAL')::BIGINT AS fatal
FROM entries GROUP BY node
