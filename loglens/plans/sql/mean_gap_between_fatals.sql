SELECT node, count(*)::BIGINT AS n,
       (epoch_us(max(local_ts)) - epoch_us(min(local_ts)))::DOUBLE / 1e6 / (count(*) - 1) AS mean_gap_s
FROM entries WHERE level = 'FATAL' AND local_ts IS NOT NULL GROUP BY node HAVING count(*) >= 2
