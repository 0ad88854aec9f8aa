SELECT policy_id,
    any_value(customer_id ORDER BY event_sk) AS customer_id,
    any_value(product_type ORDER BY event_sk) AS product_type,
    any_value(brand ORDER BY event_sk) AS brand,
    any_value(region ORDER BY event_sk) AS region,
    row_number() OVER (ORDER BY policy_id) AS policy_sk
FROM {{valid_rows}}
GROUP BY policy_id
