SELECT source_file, source_pos, policy_id, customer_id, event_type, event_timestamp,
    product_type, brand, region, premium_amount, coverage_amount, age_of_insured
FROM {{valid_rows}}
