-- The clean events with their four dimension keys.
SELECT *,
    dense_rank() OVER (ORDER BY policy_id) AS policy_sk,
    dense_rank() OVER (ORDER BY customer_id) AS customer_sk,
    dense_rank() OVER (ORDER BY product_type NULLS LAST, brand NULLS LAST) AS product_sk,
    if(region IS NULL, NULL, dense_rank() OVER (ORDER BY region NULLS LAST)) AS region_sk
FROM {{valid_rows}}
