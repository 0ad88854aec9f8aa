SELECT * FROM {{filter_lifecycle}}
QUALIFY row_number() OVER (
    PARTITION BY policy_id ORDER BY event_timestamp DESC, source_file DESC, source_pos DESC
) = 1
