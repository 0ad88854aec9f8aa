WITH states AS (
    SELECT policy_id, event_timestamp AS valid_from,
        {
            'customer_id': last_value(customer_id IGNORE NULLS) OVER history,
            'product_type': last_value(product_type IGNORE NULLS) OVER history,
            'brand': last_value(brand IGNORE NULLS) OVER history,
            'region': last_value(region IGNORE NULLS) OVER history
        } AS state
    FROM {{valid_rows}}
    WINDOW history AS (PARTITION BY policy_id ORDER BY event_no)
    QUALIFY event_no = max(event_no) OVER (PARTITION BY policy_id, event_timestamp)
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY policy_id ORDER BY valid_from)
)
SELECT policy_id, row_number() OVER versions AS version_no, valid_from,
    lead(valid_from) OVER versions AS valid_to, valid_to IS NULL AS is_current, state.*
FROM changes
WINDOW versions AS (PARTITION BY policy_id ORDER BY valid_from)
