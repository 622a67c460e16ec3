SELECT received_at::DATE AS day, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE n_tokens >= 8 AND received_at > local_ts + INTERVAL 1 HOUR)::BIGINT AS late,
       count(*) FILTER (WHERE n_tokens < 8 OR local_ts IS NULL)::BIGINT AS undated
FROM parsed GROUP BY 1
