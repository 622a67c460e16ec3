, days(weekday) AS (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), ('Thursday'), ('Friday'), ('Saturday'), ('Sunday'))
SELECT d.weekday, count(e.line_id)::BIGINT AS n
FROM days d LEFT JOIN entries e
  ON dayname(e.log_date) = d.weekday AND e.level = 'FATAL' AND contains(e.message, 'machine check interrupt')
GROUP BY d.weekday
