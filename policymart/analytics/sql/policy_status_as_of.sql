WITH earlier AS (
    SELECT *, if(activates, 'active', 'inactive') AS outcome
    FROM {{valid_rows}}
    WHERE event_type <> 'claim' AND event_date < DATE '2025-01-01'
)
SELECT policy_id, arg_max(outcome, event_no) AS status,
    arg_max(customer_id, event_no) AS customer_id,
    max(event_timestamp) AS last_event_at,
    arg_max(outcome, event_no) FILTER (landed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')
        AS status_known_then,
    status IS DISTINCT FROM status_known_then AS restated
FROM earlier
GROUP BY policy_id
