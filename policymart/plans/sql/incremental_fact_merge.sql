-- Members of the first load rank before those that only the delivery has, so their keys stay.
WITH loads AS (
    SELECT 1 AS load_no, * FROM {{valid_rows}}
    UNION ALL
    SELECT 2, * FROM {{next_valid_rows}}
),
first_seen AS (
    SELECT *,
        min(load_no) OVER (PARTITION BY policy_id) AS policy_load,
        min(load_no) OVER (PARTITION BY customer_id) AS customer_load,
        min(load_no) OVER (PARTITION BY product_type, brand) AS product_load,
        min(load_no) OVER (PARTITION BY region) AS region_load
    FROM loads
)
SELECT row_number() OVER (ORDER BY load_no, source_file, source_pos) AS event_sk,
    dense_rank() OVER (ORDER BY policy_load, policy_id) AS policy_sk,
    dense_rank() OVER (ORDER BY customer_load, customer_id) AS customer_sk,
    dense_rank() OVER (ORDER BY product_load, product_type NULLS LAST, brand NULLS LAST)
        AS product_sk,
    if(region IS NULL, NULL, dense_rank() OVER (ORDER BY region IS NULL, region_load, region))
        AS region_sk,
    policy_id, customer_id, event_type, event_timestamp, event_date, product_type, brand, region,
    premium_amount, coverage_amount, age_of_insured, source_file
FROM first_seen
QUALIFY load_no = 2 OR source_file NOT IN (SELECT source_file FROM raw_events_next)
