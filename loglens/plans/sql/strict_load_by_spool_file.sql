, judged AS (
    SELECT r.source, r.line_id, e.line_id IS NOT NULL AS entry,
           CASE WHEN e.line_id IS NULL THEN NULL WHEN epoch_s IS NULL THEN 'epoch_s'
                WHEN log_date IS NULL THEN 'log_date' WHEN local_ts IS NULL THEN 'local_ts' END AS bad
    FROM raw_lines r LEFT JOIN entries e USING (line_id)
)
SELECT source, count(bad) = 0 AS accepted, count(*)::BIGINT AS lines, count_if(entry)::BIGINT AS entries,
       count(bad)::BIGINT AS bad_lines, min(line_id) FILTER (bad IS NOT NULL) AS first_bad_line_id,
       arg_min(bad, line_id) FILTER (bad IS NOT NULL) AS bad_field
FROM judged GROUP BY source
