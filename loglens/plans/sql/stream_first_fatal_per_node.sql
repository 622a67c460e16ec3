SELECT node, min(local_ts) AS first_ts, arg_min(line_id, (local_ts, line_id)) AS line_id
FROM entries WHERE level = 'FATAL' AND local_ts IS NOT NULL GROUP BY node
