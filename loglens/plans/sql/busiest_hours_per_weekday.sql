, counts AS (
    SELECT dayname(log_date) AS weekday, hour(local_ts)::INT AS hour, count(*)::BIGINT AS n
    FROM entries WHERE log_date IS NOT NULL AND local_ts IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT weekday, row_number() OVER (PARTITION BY weekday ORDER BY n DESC, hour ASC)::INT AS rank, hour, n FROM counts
)
SELECT weekday, rank, hour, n FROM ranked WHERE rank <= 3
