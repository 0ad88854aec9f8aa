SELECT source_file, source_pos, event_timestamp, event_date FROM {{typed_rows}}
