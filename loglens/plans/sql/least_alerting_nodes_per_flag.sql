, counts AS (
    SELECT alert_flag, node, count(*)::BIGINT AS n FROM entries WHERE alert_flag <> '-' GROUP BY 1, 2
)
SELECT alert_flag, node, n FROM counts c
WHERE n = (SELECT min(n) FROM counts c2 WHERE c2.alert_flag = c.alert_flag)
