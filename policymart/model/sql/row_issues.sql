-- One row for each rule that a row of raw_events breaks.
SELECT source_file, source_pos, unnest(string_split(validation_issues, ',')) AS issue
FROM {{checked_rows}}
WHERE NOT is_valid
