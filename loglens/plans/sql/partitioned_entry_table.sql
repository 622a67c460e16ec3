SELECT log_date, count(*)::BIGINT AS n FROM entries GROUP BY log_date
