, durations AS (
    SELECT log_date, string_split(message, ' ') AS w FROM entries
    WHERE contains(message, 're-synch state event') AND log_date IS NOT NULL
)
SELECT dayname(log_date) AS weekday, avg(try_cast(w[-2] AS BIGINT))::DOUBLE AS avg_seconds
FROM durations
WHERE len(w) >= 2 AND contains(w[-1], 'seconds') AND regexp_full_match(w[-2], '[+-]?[0-9]+')
  AND try_cast(w[-2] AS BIGINT) IS NOT NULL
GROUP BY 1
