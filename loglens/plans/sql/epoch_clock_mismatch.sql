, o AS (
    SELECT line_id, node, local_ts, epoch_s,
           epoch_s - (date_diff('day', DATE '1970-01-01', local_ts::DATE)::BIGINT * 86400
                      + hour(local_ts) * 3600 + minute(local_ts) * 60 + second(local_ts)) AS offset_s
    FROM entries WHERE epoch_s IS NOT NULL AND local_ts IS NOT NULL
)
SELECT line_id, node, local_ts, epoch_s, offset_s::BIGINT AS offset_s FROM o WHERE offset_s NOT IN (25200, 28800)
