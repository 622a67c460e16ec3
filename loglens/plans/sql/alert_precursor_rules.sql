-- from incident_lines
, alerts AS (
    SELECT line_id, alert_flag AS flag, local_ts AS t, node[1:6] AS midplane FROM entries
    WHERE alert_flag <> '-' AND local_ts IS NOT NULL AND regexp_matches(node, '^R..-M.')
), pairs AS (
    SELECT a.flag AS sign, b.flag AS fault, a.line_id AS a, b.line_id AS b, b.t - a.t AS lead
    FROM alerts a JOIN alerts b ON a.midplane = b.midplane AND a.flag <> b.flag AND b.t > a.t AND b.t <= a.t + INTERVAL 3600 SECOND
), announced AS (
    SELECT sign, fault, b, max(lead) AS lead FROM pairs GROUP BY ALL
)
SELECT sign, fault, (SELECT count(*) FROM alerts WHERE flag = sign)::BIGINT AS signs,
       (SELECT count(DISTINCT a) FROM pairs p WHERE p.sign = x.sign AND p.fault = x.fault)::BIGINT AS followed,
       (SELECT count(*) FROM alerts WHERE flag = fault)::BIGINT AS faults, count(*)::BIGINT AS announced,
       avg(epoch_us(lead::INTERVAL) / 1e6) AS mean_lead_s
FROM announced x GROUP BY sign, fault
