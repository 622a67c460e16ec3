-- Typed log entries in DuckDB SQL, as an independent statement of the
-- structuring rules: one row per distinct line_id, lines of at least eight
-- whitespace-separated tokens, fields read strictly (null when unreadable).
WITH raw_lines AS (
    SELECT line_id, any_value(source) AS source, any_value(received_at) AS received_at,
           any_value(value) AS value, count(*) AS copies
    FROM log_lines GROUP BY line_id
),
collapsed AS (
    SELECT line_id, received_at, value,
           trim(regexp_replace(value, '[ \t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS s
    FROM raw_lines
),
tokens AS (
    SELECT line_id, received_at, value,
           CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END AS t
    FROM collapsed
),
fields AS (
    SELECT line_id, received_at, value, t, len(t) AS n_tokens,
           string_split(t[3], '.') AS dp,
           regexp_split_to_array(t[5], '[-.]') AS tp,
           regexp_full_match(t[2], '[+-]?[0-9]+') AS epoch_ok,
           regexp_full_match(t[3], '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}') AS date_ok,
           regexp_full_match(t[5], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}-[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{1,6}') AS ts_ok
    FROM tokens
),
parsed AS (
    SELECT line_id, received_at, value, n_tokens,
           t[1] AS alert_flag,
           CASE WHEN epoch_ok THEN try_cast(t[2] AS BIGINT) END AS epoch_s,
           CASE WHEN date_ok THEN try(make_date(dp[1]::BIGINT, dp[2]::BIGINT, dp[3]::BIGINT)) END AS log_date,
           t[4] AS node,
           CASE WHEN ts_ok AND tp[6]::INT < 60 THEN
               try(make_timestamp(tp[1]::BIGINT, tp[2]::BIGINT, tp[3]::BIGINT, tp[4]::BIGINT, tp[5]::BIGINT, tp[6]::DOUBLE))
               + to_microseconds(rpad(tp[7], 6, '0')::BIGINT)
           END AS local_ts,
           t[6] AS node_repeated, t[7] AS message_type, t[8] AS component, t[9] AS level,
           CASE WHEN n_tokens >= 10 THEN array_to_string(t[10:], ' ') ELSE '' END AS message
    FROM fields
),
entries AS (
    SELECT line_id, alert_flag, epoch_s, log_date, node, local_ts, node_repeated,
           message_type, component, level, message
    FROM parsed WHERE n_tokens >= 8
)
