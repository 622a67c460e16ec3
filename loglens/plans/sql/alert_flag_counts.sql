SELECT alert_flag, count(*)::BIGINT AS n, count(DISTINCT node)::BIGINT AS nodes FROM entries GROUP BY alert_flag
