WITH cells AS (
    SELECT *, first(value) OVER (PARTITION BY policy_id, attribute ORDER BY event_sk) AS first_value
    FROM {{valid_rows}} UNPIVOT (value FOR attribute IN (customer_id, product_type, brand, region))
)
SELECT policy_id, attribute, count(DISTINCT value) AS distinct_count,
    min(first_value) AS dimension_value, arg_max(value, event_no) AS latest_value,
    count(*) FILTER (value <> first_value) AS differing_events,
    latest_value <> dimension_value AS stale
FROM cells
GROUP BY policy_id, attribute
HAVING distinct_count > 1
