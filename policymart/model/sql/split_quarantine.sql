SELECT source_file, source_pos, if(is_valid, 'clean', 'quarantine') AS destination
FROM {{checked_rows}}
