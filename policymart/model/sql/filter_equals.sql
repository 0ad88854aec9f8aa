SELECT * FROM {{clean_events}} WHERE event_type = 'renewal' AND product_type = 'auto'
