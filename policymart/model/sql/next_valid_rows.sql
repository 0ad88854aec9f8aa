-- The clean events of the next delivery.
WITH raw_events AS (SELECT * FROM raw_events_next)
SELECT * FROM {{valid_rows}}
