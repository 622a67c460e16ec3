SELECT n_tokens::INT AS tokens, count(*)::BIGINT AS n FROM parsed GROUP BY 1
