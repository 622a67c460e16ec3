, timed AS (
    SELECT p.line_id, p.local_ts, p.received_at FROM parsed p WHERE p.n_tokens >= 8 AND p.local_ts IS NOT NULL
)
SELECT line_id, local_ts, received_at,
       floor((epoch_us(received_at) - epoch_us(local_ts)) / 1e6)::BIGINT AS delay_s
FROM timed WHERE received_at > local_ts + INTERVAL 2 HOUR
