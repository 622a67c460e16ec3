SELECT component, level, count(*)::BIGINT AS n FROM entries GROUP BY component, level
