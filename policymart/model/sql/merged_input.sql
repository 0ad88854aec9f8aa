-- The next delivery and the earlier files that it does not replace.
SELECT * FROM main.raw_events WHERE source_file NOT IN (SELECT source_file FROM raw_events_next)
UNION ALL BY NAME
SELECT * FROM raw_events_next
