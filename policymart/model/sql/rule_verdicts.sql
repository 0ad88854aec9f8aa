-- The rows of a relation named candidates, with the rules that each one breaks.
SELECT *,
    concat_ws(
        ',',
        CASE WHEN coalesce(policy_id, '') = '' THEN 'missing_policy_id' END,
        CASE WHEN coalesce(customer_id, '') = '' THEN 'missing_customer_id' END,
        CASE WHEN coalesce(event_type, '') = '' THEN 'missing_event_type' END,
        CASE WHEN event_timestamp IS NULL THEN 'missing_event_timestamp' END,
        CASE WHEN event_type NOT IN ('purchase', 'renewal', 'cancellation', 'claim')
            THEN 'invalid_event_type' END,
        CASE WHEN coverage_amount <= -1000000000 THEN 'invalid_coverage_amount' END,
        CASE WHEN event_timestamp IS NULL THEN 'invalid_event_timestamp' END
    ) AS validation_issues,
    validation_issues = '' AS is_valid
FROM candidates
