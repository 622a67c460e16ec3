SELECT line_id, epoch_s, (DATE '1970-01-01' + (floor(epoch_s / 86400.0))::INT) AS utc_date, log_date,
       (DATE '1970-01-01' + (floor(epoch_s / 86400.0))::INT) = log_date AS same_day
FROM entries WHERE epoch_s IS NOT NULL
