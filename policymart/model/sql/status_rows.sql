-- Each policy's status, by natural keys.
SELECT policy_id, if(event_type = 'cancellation', 'inactive', 'active') AS status, customer_id,
    event_timestamp AS last_event_at, event_type AS last_event_type
FROM {{latest_per_policy}}
