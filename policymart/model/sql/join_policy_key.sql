SELECT source_file, source_pos, policy_id, policy_sk FROM {{keyed_rows}}
