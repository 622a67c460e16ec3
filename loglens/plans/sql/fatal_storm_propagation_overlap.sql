-- from incident_lines
, fatal AS (
    SELECT line_id, node, local_ts AS t, date_trunc('minute', local_ts) AS minute,
           CASE WHEN regexp_matches(node, '^R..-M.') THEN node[1:3] ELSE 'other' END AS rack
    FROM entries WHERE level = 'FATAL' AND local_ts IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN t <= lag(t) OVER (ORDER BY t, line_id) + INTERVAL 1 SECOND THEN NULL ELSE t END AS st FROM fatal
), chained AS (
    SELECT *, max(st) OVER (ORDER BY t, line_id ROWS UNBOUNDED PRECEDING) AS chain_start FROM marked
), links AS (
    SELECT DISTINCT a.node AS a, b.node AS b FROM (SELECT DISTINCT node, chain_start FROM chained) a
    JOIN (SELECT DISTINCT node, chain_start FROM chained) b USING (chain_start)
), reached AS (
    WITH RECURSIVE r(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM r JOIN links l ON r.b = l.a) SELECT * FROM r
), groups AS (
    SELECT a AS node, min(b) AS group_id FROM reached GROUP BY a HAVING count(*) > 1
), storms AS (
    SELECT minute, count(DISTINCT node) AS storm_nodes FROM fatal GROUP BY minute HAVING count(DISTINCT node) >= 5
)
SELECT minute, chain_start, min(group_id) AS group_id, count(DISTINCT node)::BIGINT AS nodes, count(DISTINCT rack)::BIGINT AS racks,
       count(*)::BIGINT AS n, any_value(storm_nodes)::BIGINT AS storm_nodes
FROM chained JOIN storms USING (minute) LEFT JOIN groups USING (node) GROUP BY minute, chain_start
