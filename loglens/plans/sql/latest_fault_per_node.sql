SELECT node, max(log_date) AS latest_date, count(*)::BIGINT AS n FROM entries
WHERE level = 'FATAL' AND contains(message, 'Error reading message prefix') AND log_date IS NOT NULL
GROUP BY node
