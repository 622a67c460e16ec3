SELECT line_id, log_date, node, component, message FROM entries
WHERE level = 'FATAL' AND contains(message, 'Error reading message prefix')
