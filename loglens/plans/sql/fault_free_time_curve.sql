WITH lines AS (
    SELECT 'log_lines' AS log, line_id, any_value(value) AS value FROM log_lines GROUP BY line_id
    UNION ALL SELECT 'incident_lines', line_id, any_value(value) FROM incident_lines GROUP BY line_id
), collapsed AS (
    SELECT log, line_id, value,
           string_split(trim(regexp_replace(value, '[ \t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ' ') AS t
    FROM lines
), stamps AS (
    SELECT log, line_id, value, CASE WHEN regexp_matches(t[4], '^R..-M.') THEN t[4][1:6] ELSE 'other' END AS midplane, t[9] AS level,
           regexp_split_to_array(t[5], '[-.]') AS p FROM collapsed
    WHERE len(t) >= 8 AND regexp_full_match(t[5], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}-[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{1,6}')
), timed AS (
    SELECT log, line_id, value, midplane, level, CASE WHEN p[6]::INT < 60 THEN
           try(make_timestamp(p[1]::BIGINT, p[2]::BIGINT, p[3]::BIGINT, p[4]::BIGINT, p[5]::BIGINT, p[6]::DOUBLE)) + to_microseconds(rpad(p[7], 6, '0')::BIGINT) END AS ts
    FROM stamps
), marked AS (
    SELECT midplane, ts, CASE WHEN ts <= lag(ts) OVER w + INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS st
    FROM timed WHERE ts IS NOT NULL AND level = 'FATAL' AND midplane <> 'other' WINDOW w AS (PARTITION BY midplane ORDER BY ts, log, line_id)
), numbered AS (
    SELECT midplane, ts, sum(st) OVER (PARTITION BY midplane ORDER BY ts) AS i FROM marked
), incidents AS (
    SELECT midplane, min(ts) AS a, max(ts) AS b FROM numbered GROUP BY midplane, i
), spans AS (
    SELECT b, lead(a) OVER (PARTITION BY midplane ORDER BY a) AS next, (SELECT max(ts) FROM timed) AS last FROM incidents
), lengths AS (
    SELECT (epoch_us(coalesce(next, last)) - epoch_us(b)) // 3600000000 AS hours, next IS NOT NULL AS finished FROM spans
), steps AS (
    SELECT hours, (SELECT count(*) FROM lengths l WHERE l.hours >= x.hours) AS at_risk, count(*) AS failed FROM lengths x WHERE finished GROUP BY hours
)
SELECT hours::BIGINT AS hours, at_risk::BIGINT AS at_risk, failed::BIGINT AS failed,
       (SELECT product(1 - s.failed / s.at_risk) FROM steps s WHERE s.hours <= steps.hours) AS survival FROM steps
