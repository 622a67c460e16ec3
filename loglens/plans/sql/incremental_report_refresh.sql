, alerts AS (
    SELECT node, count(*) AS n FROM entries WHERE contains(alert_flag, 'KERNRTSP') GROUP BY node
), durations AS (
    SELECT dayname(log_date) AS weekday, string_split(message, ' ') AS w FROM entries
    WHERE contains(message, 're-synch state event') AND log_date IS NOT NULL
)
SELECT 'monday_machine_check_count' AS report, 'Monday' AS item, count(*)::DOUBLE AS value FROM entries
WHERE level = 'FATAL' AND contains(message, 'machine check interrupt') AND dayname(log_date) = 'Monday'
UNION ALL
SELECT 'resynch_mean_by_weekday', weekday, avg(try_cast(w[-2] AS BIGINT)) FROM durations
WHERE contains(w[-1], 'seconds') AND regexp_full_match(w[-2], '[+-]?[0-9]+') AND try_cast(w[-2] AS BIGINT) IS NOT NULL GROUP BY weekday
UNION ALL
(SELECT 'busiest_hours_top5', hour(local_ts)::VARCHAR, count(*) FROM entries WHERE local_ts IS NOT NULL
 GROUP BY hour(local_ts) ORDER BY count(*) DESC, hour(local_ts) LIMIT 5)
UNION ALL
SELECT 'least_kernrtsp_nodes', node, n FROM alerts WHERE n = (SELECT min(n) FROM alerts)
UNION ALL
SELECT 'latest_prefix_error_date', max(log_date)::VARCHAR, NULL FROM entries
WHERE level = 'FATAL' AND contains(message, 'Error reading message prefix')
UNION ALL
SELECT 'fatal_errors_by_node', node, count(*) FROM entries
WHERE level = 'FATAL' AND contains(lower(message), 'error') GROUP BY node
