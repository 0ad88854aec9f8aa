SELECT source_file, source_pos, validation_issues, is_valid FROM {{checked_rows}}
