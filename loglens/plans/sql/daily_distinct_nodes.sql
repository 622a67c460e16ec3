SELECT log_date, count(DISTINCT node)::BIGINT AS nodes, count(*)::BIGINT AS n
FROM entries WHERE log_date IS NOT NULL GROUP BY log_date
