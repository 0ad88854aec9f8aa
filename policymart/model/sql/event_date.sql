SELECT source_file, source_pos, event_date FROM {{valid_rows}}
