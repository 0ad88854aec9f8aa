SELECT * FROM {{build_model}} WHERE table_name NOT IN ('clean_events', 'quarantined_events')
