SELECT event_sk, policy_sk, customer_sk, policy_id, event_timestamp, event_date,
    brand, region, premium_amount
FROM {{fact_policy_events}}
WHERE event_type = 'renewal' AND product_type = 'auto' AND year(event_date) = 2024
