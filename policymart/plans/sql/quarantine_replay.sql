WITH rejected AS {{quarantined_originals}},
winners AS (
    SELECT * FROM event_fixes
    QUALIFY row_number() OVER (
        PARTITION BY source_file, source_pos, field_name ORDER BY fixed_at DESC, fix_id DESC
    ) = 1
),
fields AS (
    SELECT source_file, source_pos, field_name, fix_id,
        if(fix_id IS NULL, written, new_value) AS text
    FROM rejected
    UNPIVOT INCLUDE NULLS (
        written FOR field_name IN (
            policy_id, customer_id, event_type, event_timestamp, policy_type,
            premium_amount, coverage_amount, age_of_insured, region
        )
    )
    LEFT JOIN winners USING (source_file, source_pos, field_name)
),
mended AS (
    SELECT source_file, source_pos, count(fix_id) AS fields_fixed,
        map(list(field_name), list(text)) AS field
    FROM fields
    GROUP BY ALL
)
SELECT source_file, source_pos, fields_fixed, is_valid AS recovered, validation_issues,
    policy_id, customer_id, event_type, event_timestamp, product_type, brand, region,
    premium_amount, coverage_amount, age_of_insured
FROM (
    WITH raw_events AS (
        SELECT source_file, source_pos, fields_fixed,
            field['policy_id'] AS policy_id, field['customer_id'] AS customer_id,
            field['event_type'] AS event_type, field['event_timestamp'] AS event_timestamp,
            field['policy_type'] AS policy_type, field['premium_amount'] AS premium_amount,
            field['coverage_amount'] AS coverage_amount, field['age_of_insured'] AS age_of_insured,
            field['region'] AS region
        FROM mended
    )
    SELECT * FROM {{checked_rows}}
)
