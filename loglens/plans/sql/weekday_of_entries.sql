SELECT line_id, dayname(log_date) AS weekday, hour(local_ts)::INT AS hour FROM entries
