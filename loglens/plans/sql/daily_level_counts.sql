SELECT log_date, level, count(*)::BIGINT AS n FROM entries WHERE log_date IS NOT NULL GROUP BY log_date, level
