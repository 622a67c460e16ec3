SELECT line_id, source, received_at, value, copies::BIGINT AS copies FROM raw_lines
