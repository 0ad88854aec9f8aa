SELECT * EXCLUDE (landed_at, is_valid)
FROM raw_events JOIN {{validation_issues}} USING (source_file, source_pos)
WHERE NOT is_valid
