, words AS (
    SELECT line_id, log_date, string_split(message, ' ') AS w FROM entries
    WHERE contains(message, 're-synch state event')
), durs AS (
    SELECT line_id, log_date, w[-1] AS unit_token,
           CASE WHEN len(w) >= 2 AND regexp_full_match(w[-2], '[+-]?[0-9]+') THEN try_cast(w[-2] AS BIGINT) END AS duration
    FROM words
)
SELECT line_id, unit_token, duration,
       (contains(unit_token, 'seconds') AND duration IS NOT NULL AND log_date IS NOT NULL) AS kept
FROM durs
