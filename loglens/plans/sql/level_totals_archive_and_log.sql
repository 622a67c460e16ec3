, a AS (SELECT level, count(*)::BIGINT AS c FROM log_archive GROUP BY level),
  l AS (SELECT level, count(*)::BIGINT AS c FROM entries GROUP BY level)
SELECT coalesce(a.level, l.level) AS level, coalesce(a.c, 0)::BIGINT AS from_archive, coalesce(l.c, 0)::BIGINT AS from_log
FROM a FULL OUTER JOIN l ON a.level IS NOT DISTINCT FROM l.level
