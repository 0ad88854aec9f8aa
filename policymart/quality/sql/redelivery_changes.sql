WITH earlier AS (
    SELECT *, [policy_id, customer_id, event_type, event_timestamp, policy_type,
        premium_amount, coverage_amount, age_of_insured, region] AS fields
    FROM raw_events JOIN {{validation_issues}} USING (source_file, source_pos)
    WHERE source_file IN (SELECT source_file FROM raw_events_next)
),
later AS (
    WITH raw_events AS (SELECT * FROM raw_events_next)
    SELECT *, [policy_id, customer_id, event_type, event_timestamp, policy_type,
        premium_amount, coverage_amount, age_of_insured, region] AS fields
    FROM raw_events JOIN {{validation_issues}} USING (source_file, source_pos)
    WHERE source_file IN (SELECT source_file FROM earlier)
)
SELECT source_file, source_pos,
    CASE
        WHEN earlier.fields IS NULL THEN 'added'
        WHEN later.fields IS NULL THEN 'withdrawn'
        ELSE 'changed'
    END AS change,
    CASE WHEN change = 'changed' THEN array_to_string([
        name
        FOR name, place IN ['policy_id', 'customer_id', 'event_type', 'event_timestamp',
            'policy_type', 'premium_amount', 'coverage_amount', 'age_of_insured', 'region']
        IF earlier.fields[place] IS DISTINCT FROM later.fields[place]
    ], ',') END AS changed_fields,
    earlier.is_valid AS was_valid,
    later.is_valid
FROM earlier FULL JOIN later USING (source_file, source_pos)
WHERE earlier.fields IS DISTINCT FROM later.fields
