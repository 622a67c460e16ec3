-- Typed entries of the legacy CSV export in DuckDB SQL: each line split at
-- its first nine commas, the tenth field being the rest of the line.
WITH pieces AS (
    SELECT line_id, string_split(value, ',') AS p FROM csv_lines
    WHERE NOT regexp_full_match(value, '[ \t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
), f AS (
    SELECT line_id,
           nullif(p[1], '') AS f0, nullif(p[2], '') AS f1, nullif(p[3], '') AS f2, nullif(p[4], '') AS f3,
           nullif(p[5], '') AS f4, nullif(p[6], '') AS f5, nullif(p[7], '') AS f6, nullif(p[8], '') AS f7,
           nullif(p[9], '') AS f8,
           CASE WHEN len(p) >= 10 THEN array_to_string(p[10:], ',') END AS f9
    FROM pieces
), legacy_entries AS (
    SELECT line_id, f0 AS alert_flag,
           CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN try_cast(f1 AS BIGINT) END AS epoch_s,
           CASE WHEN regexp_full_match(f2, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}') THEN
               try(make_date(string_split(f2, '.')[1]::BIGINT, string_split(f2, '.')[2]::BIGINT, string_split(f2, '.')[3]::BIGINT)) END AS log_date,
           f3 AS node,
           CASE WHEN regexp_full_match(f4, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}-[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{1,6}')
                     AND regexp_split_to_array(f4, '[-.]')[6]::INT < 60 THEN
               try(make_timestamp(regexp_split_to_array(f4, '[-.]')[1]::BIGINT, regexp_split_to_array(f4, '[-.]')[2]::BIGINT,
                                  regexp_split_to_array(f4, '[-.]')[3]::BIGINT, regexp_split_to_array(f4, '[-.]')[4]::BIGINT,
                                  regexp_split_to_array(f4, '[-.]')[5]::BIGINT, regexp_split_to_array(f4, '[-.]')[6]::DOUBLE))
               + to_microseconds(rpad(regexp_split_to_array(f4, '[-.]')[7], 6, '0')::BIGINT) END AS local_ts,
           f5 AS node_repeated, f6 AS message_type, f7 AS component, f8 AS level,
           CASE WHEN f9 IS NOT NULL THEN trim(regexp_replace(f9, '[ \t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) END AS message
    FROM f
)
SELECT max(log_date) AS latest_date FROM legacy_entries
WHERE level = 'FATAL' AND contains(message, 'Error reading message prefix')
