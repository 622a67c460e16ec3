SELECT line_id, source, received_at, value FROM raw_lines
