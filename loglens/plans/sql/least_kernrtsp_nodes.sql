, counts AS (
    SELECT node, count(*)::BIGINT AS n FROM entries WHERE contains(alert_flag, 'KERNRTSP') GROUP BY node
)
SELECT node, n FROM counts WHERE n = (SELECT min(n) FROM counts)
