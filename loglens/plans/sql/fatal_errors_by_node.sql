SELECT node, count(*)::BIGINT AS n FROM entries
WHERE level = 'FATAL' AND contains(lower(message), 'error') GROUP BY node
