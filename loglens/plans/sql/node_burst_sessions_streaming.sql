WITH lines AS (
    SELECT 'log_lines' AS log, line_id, any_value(value) AS value FROM log_lines GROUP BY line_id
    UNION ALL SELECT 'incident_lines', line_id, any_value(value) FROM incident_lines GROUP BY line_id
), collapsed AS (
    SELECT log, line_id,
           string_split(trim(regexp_replace(value, '[ \t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ' ') AS t
    FROM lines
), stamps AS (
    SELECT log, line_id, t[4] AS node, regexp_split_to_array(t[5], '[-.]') AS p FROM collapsed
    WHERE len(t) >= 8 AND t[1] <> '-'
      AND regexp_full_match(t[5], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}-[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{1,6}')
), alerts AS (
    SELECT log, line_id, node, CASE WHEN p[6]::INT < 60 THEN
           try(make_timestamp(p[1]::BIGINT, p[2]::BIGINT, p[3]::BIGINT, p[4]::BIGINT, p[5]::BIGINT, p[6]::DOUBLE)) + to_microseconds(rpad(p[7], 6, '0')::BIGINT) END AS ts
    FROM stamps
), starts AS (
    SELECT *, CASE WHEN ts <= lag(ts) OVER w + INTERVAL 60 SECOND THEN 0 ELSE 1 END AS st
    FROM alerts WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY log, node ORDER BY ts, line_id)
), numbered AS (
    SELECT *, sum(st) OVER (PARTITION BY log, node ORDER BY ts, line_id ROWS UNBOUNDED PRECEDING) AS burst FROM starts
)
SELECT log, node, min(ts) AS burst_start, max(ts) AS burst_end, count(*)::BIGINT AS n
FROM numbered GROUP BY log, node, burst
