SELECT log_date, count(*)::BIGINT AS n FROM entries WHERE log_date IS NOT NULL
GROUP BY log_date ORDER BY n DESC, log_date ASC LIMIT 10
