SELECT count(*)::BIGINT AS n FROM entries
WHERE level = 'FATAL' AND contains(message, 'machine check interrupt')
  AND dayname(log_date) = 'Monday'
