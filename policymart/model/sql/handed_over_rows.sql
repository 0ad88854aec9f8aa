-- The rows of typed_events in the form of typed raw events.
SELECT policy_id, customer_id, event_type,
    make_timestamp(epoch_us(event_timestamp)) AS event_timestamp,
    policy_type.type AS product_type,
    policy_type.brand AS brand,
    cast(NULL AS VARCHAR) AS region,
    CASE WHEN isfinite(premium_amount) THEN premium_amount END AS premium_amount,
    cast(coverage_amount AS DOUBLE) AS coverage_amount,
    cast(age_of_insured AS DOUBLE) AS age_of_insured,
    sales_channel
FROM typed_events
