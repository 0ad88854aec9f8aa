SELECT dimension,
    coalesce(policy_id, customer_id, region, product_type) AS natural_key,
    CASE dimension WHEN 'dim_product' THEN brand END AS brand,
    coalesce(policy_sk, customer_sk, region_sk, product_sk) AS surrogate_key
FROM {{build_dimensions}}
