WITH matching AS (
    SELECT log_date FROM log_archive WHERE level = 'FATAL' AND contains(message, 'Error reading message prefix')
)
SELECT max(log_date) AS latest_date FROM matching
