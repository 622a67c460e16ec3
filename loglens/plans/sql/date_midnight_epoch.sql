SELECT log_date, (date_diff('day', DATE '1970-01-01', log_date)::BIGINT * 86400) AS midnight_epoch, count(*)::BIGINT AS n
FROM entries WHERE log_date IS NOT NULL GROUP BY log_date
