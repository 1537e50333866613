SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM investigators
