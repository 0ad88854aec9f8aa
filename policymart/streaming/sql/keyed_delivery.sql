SELECT source_file, source_pos, events.policy_id, policy_sk, customer_sk, product_sk, region_sk,
    policy_sk + customer_sk + product_sk IS NULL
        OR (events.region IS NOT NULL AND region_sk IS NULL) AS has_new_member
FROM {{next_valid_rows}} AS events
LEFT JOIN {{dim_policy}} AS policies ON events.policy_id = policies.policy_id
LEFT JOIN {{dim_customer}} AS customers ON events.customer_id = customers.customer_id
LEFT JOIN {{dim_region}} AS regions ON events.region = regions.region
LEFT JOIN {{dim_product}} AS products
    ON events.product_type IS NOT DISTINCT FROM products.product_type
    AND events.brand IS NOT DISTINCT FROM products.brand
