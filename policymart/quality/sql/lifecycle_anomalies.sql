WITH paired AS (
    SELECT *, lag(event_type) OVER history AS previous_type,
        lag(event_timestamp) OVER history AS previous_at
    FROM {{valid_rows}}
    WHERE event_type <> 'claim'
    WINDOW history AS (PARTITION BY policy_id ORDER BY event_no)
)
SELECT source_file, source_pos, policy_id, event_type, event_timestamp,
    CASE concat(previous_type, '>', event_type)
        WHEN '>renewal' THEN 'no_purchase'
        WHEN '>cancellation' THEN 'no_purchase'
        WHEN 'purchase>purchase' THEN 'purchase_while_active'
        WHEN 'renewal>purchase' THEN 'purchase_while_active'
        WHEN 'cancellation>cancellation' THEN 'repeat_cancellation'
        WHEN 'cancellation>renewal' THEN 'renewal_after_cancellation'
    END AS anomaly,
    previous_type, previous_at
FROM paired
WHERE anomaly IS NOT NULL
