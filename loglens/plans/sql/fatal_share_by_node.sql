SELECT node, count(*)::BIGINT AS n, count(*) FILTER (WHERE level = 'FATAL')::BIGINT AS fatal,
       (count(*) FILTER (WHERE level = 'FATAL'))::DOUBLE / count(*) AS share
FROM entries GROUP BY node
