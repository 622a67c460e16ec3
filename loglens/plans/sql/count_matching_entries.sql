SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE level = 'FATAL' AND contains(message, 'machine check interrupt'))::BIGINT AS matching
FROM entries
