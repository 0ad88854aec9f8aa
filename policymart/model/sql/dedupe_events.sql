SELECT *, count(*) OVER copies AS copy_count
FROM {{clean_events}}
WINDOW copies AS (PARTITION BY policy_id, customer_id, event_type, event_timestamp)
QUALIFY row_number() OVER (copies ORDER BY source_file, source_pos) = 1
