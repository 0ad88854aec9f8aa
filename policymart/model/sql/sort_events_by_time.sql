SELECT event_no AS row_no, event_sk, policy_id, event_type, event_timestamp FROM {{valid_rows}}
