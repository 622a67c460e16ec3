, located AS (
    SELECT CASE WHEN regexp_matches(node, '^R..-M.') THEN node[1:3] ELSE 'other' END AS rack,
           CASE WHEN regexp_matches(node, '^R..-M.') THEN node[1:6] ELSE 'other' END AS midplane
    FROM entries WHERE level = 'FATAL'
)
SELECT 'midplane' AS grain, rack, midplane, count(*)::BIGINT AS n FROM located GROUP BY rack, midplane
UNION ALL SELECT 'rack', rack, NULL, count(*)::BIGINT FROM located GROUP BY rack
UNION ALL SELECT 'all', NULL, NULL, count(*)::BIGINT FROM located HAVING count(*) > 0
