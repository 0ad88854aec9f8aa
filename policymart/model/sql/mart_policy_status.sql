SELECT policy_sk, policy_id, customer_sk, if(activates, 'active', 'inactive') AS status,
    event_timestamp AS last_event_at, event_type AS last_event_type
FROM {{keyed_rows}}
WHERE event_type <> 'claim'
QUALIFY event_no = max(event_no) OVER (PARTITION BY policy_id)
