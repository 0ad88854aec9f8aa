WITH lost AS (
    SELECT source_file, source_pos,
        [
            if(event_timestamp IS NULL, 'event_timestamp', ''),
            if(coalesce(product_type, brand) IS NULL, 'policy_type', ''),
            if(premium_amount IS NULL, 'premium_amount', ''),
            if(coverage_amount IS NULL, 'coverage_amount', ''),
            if(age_of_insured IS NULL, 'age_of_insured', '')
        ] AS null_after_typing
    FROM {{typed_rows}}
),
cells AS (
    SELECT *, count(value) OVER (PARTITION BY field_name, value) AS frequency
    FROM (FROM raw_events JOIN lost USING (source_file, source_pos))
    UNPIVOT INCLUDE NULLS (
        value FOR field_name IN (
            policy_id, customer_id, event_type, event_timestamp, policy_type,
            premium_amount, coverage_amount, age_of_insured, region
        )
    )
)
SELECT field_name, count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
    max(length(value)) AS max_length, any_value(value ORDER BY frequency DESC, value) AS top_value,
    max(frequency) AS top_count,
    count(*) FILTER (value <> '' AND list_contains(null_after_typing, field_name)) AS lost_count
FROM cells
GROUP BY field_name
