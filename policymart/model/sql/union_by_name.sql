SELECT origin, source_file, source_pos, policy_id, customer_id, event_type, event_timestamp,
    product_type, brand, region, premium_amount, coverage_amount, age_of_insured, sales_channel
FROM (
    SELECT 'raw_events' AS origin, * FROM {{typed_rows}}
    UNION ALL BY NAME
    (
        WITH raw_events AS (SELECT * FROM raw_events_next)
        SELECT 'raw_events_next' AS origin, * FROM {{typed_rows}}
    )
    UNION ALL BY NAME
    SELECT 'typed_events' AS origin, * FROM {{handed_over_rows}}
)
