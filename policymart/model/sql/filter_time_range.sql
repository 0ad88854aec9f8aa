SELECT * FROM {{clean_events}} WHERE year(event_timestamp) = 2024
