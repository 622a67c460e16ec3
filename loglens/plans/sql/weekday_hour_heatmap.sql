SELECT dayname(log_date) AS weekday, hour(local_ts)::INT AS hour, count(*)::BIGINT AS n
FROM entries WHERE log_date IS NOT NULL AND local_ts IS NOT NULL GROUP BY 1, 2
