WITH deciding AS (
    SELECT * FROM {{valid_rows}}
    WHERE event_type <> 'claim' AND event_date < DATE '2025-07-01'
    QUALIFY event_no = max(event_no) OVER (PARTITION BY policy_id)
)
SELECT policy_id, customer_id, product_type, premium_amount AS last_premium,
    event_date + 365 AS due_date, cast(due_date - DATE '2025-07-01' AS INT) AS days_left,
    if(days_left < 0, 'overdue', 'due') AS due_state
FROM deciding
WHERE activates AND days_left <= 30
