SELECT source_file, source_pos, policy_id, event_type, if(activates, 'active', 'inactive') AS status
FROM {{valid_rows}}
WHERE event_type <> 'claim'
