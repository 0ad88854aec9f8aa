-- Lifecycle events, each with the day of its policy's next one.
SELECT *, lead(event_date, 1, DATE '9999-12-31') OVER (PARTITION BY policy_id ORDER BY event_no)
    AS next_date
FROM {{valid_rows}}
WHERE event_type <> 'claim'
