WITH loads AS (
    SELECT *, row_number() OVER (ORDER BY event_timestamp DESC, load_no DESC, event_sk DESC) AS age
    FROM (SELECT 1 AS load_no, * FROM {{valid_rows}} UNION ALL SELECT 2, * FROM {{next_valid_rows}})
),
states AS (
    SELECT policy_id, after_load,
        {
            'customer_id': any_value(customer_id ORDER BY age),
            'product_type': any_value(product_type ORDER BY age),
            'brand': any_value(brand ORDER BY age),
            'region': any_value(region ORDER BY age)
        } AS state
    FROM (SELECT *, unnest(range(load_no, 3)) AS after_load FROM loads)
    GROUP BY policy_id, after_load
)
SELECT policy_id, row_number() OVER (ORDER BY earlier.state IS NULL, policy_id) AS policy_sk,
    unnest(later.state),
    CASE
        WHEN earlier.state IS NULL THEN 'inserted'
        WHEN earlier.state IS DISTINCT FROM later.state THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM (FROM states WHERE after_load = 2) AS later
LEFT JOIN (FROM states WHERE after_load = 1) AS earlier USING (policy_id)
