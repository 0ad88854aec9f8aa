SELECT count(*) AS raw_row_count,
    count(*) FILTER (is_valid) AS clean_row_count,
    count(*) FILTER (NOT is_valid) AS quarantine_row_count
FROM {{checked_rows}}
