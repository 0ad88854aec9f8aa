WITH raw_events AS (SELECT * FROM raw_events_next)
SELECT * FROM {{build_model}} WHERE table_name <> 'clean_events'
