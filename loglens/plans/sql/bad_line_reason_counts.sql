, reasons AS (
    SELECT CASE WHEN n_tokens < 8 THEN 'too_short' WHEN log_date IS NULL THEN 'bad_date'
                WHEN local_ts IS NULL THEN 'bad_time' WHEN epoch_s IS NULL THEN 'bad_epoch' ELSE 'valid' END AS reason
    FROM parsed
)
SELECT reason, count(*)::BIGINT AS n FROM reasons GROUP BY reason
