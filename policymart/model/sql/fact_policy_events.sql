SELECT event_sk, policy_sk, customer_sk, product_sk, region_sk, policy_id, customer_id,
    event_type, event_timestamp, event_date, product_type, brand, region,
    premium_amount, coverage_amount, age_of_insured, source_file
FROM {{keyed_rows}}
