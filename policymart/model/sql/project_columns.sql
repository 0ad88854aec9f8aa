SELECT * EXCLUDE (event_sk, policy_sk, customer_sk, product_sk, region_sk)
FROM {{fact_policy_events}}
