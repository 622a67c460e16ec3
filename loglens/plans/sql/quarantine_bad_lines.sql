, reasons AS (
    SELECT line_id, value,
           CASE WHEN n_tokens < 8 THEN 'too_short' WHEN log_date IS NULL THEN 'bad_date'
                WHEN local_ts IS NULL THEN 'bad_time' WHEN epoch_s IS NULL THEN 'bad_epoch' END AS reason
    FROM parsed
)
SELECT line_id, reason, value FROM reasons WHERE reason IS NOT NULL
