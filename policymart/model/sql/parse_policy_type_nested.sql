SELECT policy_id, event_timestamp, product_type, brand FROM {{clean_typed_events}}
