, words AS (
    SELECT log_date, string_split(message, ' ') AS w FROM entries
    WHERE contains(message, 're-synch state event') AND log_date IS NOT NULL
), durations AS (
    SELECT dayname(log_date) AS weekday, try_cast(w[-2] AS BIGINT) AS s FROM words
    WHERE len(w) >= 2 AND contains(w[-1], 'seconds') AND regexp_full_match(w[-2], '[+-]?[0-9]+')
)
SELECT weekday, count(*)::BIGINT AS n, min(s) AS min_seconds, max(s) AS max_seconds, avg(s)::DOUBLE AS avg_seconds
FROM durations WHERE s IS NOT NULL GROUP BY weekday
