SELECT source_file, source_pos, event_sk FROM {{valid_rows}}
