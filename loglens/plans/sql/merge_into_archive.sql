, new_rows AS (
    SELECT p.alert_flag, p.epoch_s, p.log_date, p.node, t.t[5] AS date_time, p.node_repeated,
           p.message_type, p.component, p.level, p.message
    FROM parsed p JOIN tokens t USING (line_id) WHERE p.n_tokens >= 8
)
SELECT DISTINCT * FROM (SELECT * FROM log_archive UNION ALL SELECT * FROM new_rows)
