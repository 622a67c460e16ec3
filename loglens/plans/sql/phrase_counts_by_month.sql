, phrases(phrase) AS (VALUES ('machine check interrupt'), ('re-synch state event'), ('Error reading message prefix'))
SELECT p.phrase, strftime(e.log_date, '%Y-%m') AS month, count(*)::BIGINT AS n
FROM entries e JOIN phrases p ON contains(e.message, p.phrase)
WHERE e.log_date IS NOT NULL GROUP BY 1, 2
