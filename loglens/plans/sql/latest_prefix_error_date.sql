SELECT max(log_date) AS latest_date FROM entries
WHERE level = 'FATAL' AND contains(message, 'Error reading message prefix')
