WITH counts AS (
    SELECT count(*) FILTER (is_valid) AS clean_events,
        count(*) FILTER (NOT is_valid) AS quarantined_events,
        count(DISTINCT customer_id) FILTER (is_valid) AS dim_customer,
        count(DISTINCT [product_type, brand]) FILTER (is_valid) AS dim_product,
        count(DISTINCT region) FILTER (is_valid) AS dim_region,
        count(DISTINCT policy_id) FILTER (is_valid) AS dim_policy,
        count(*) FILTER (is_valid) AS fact_policy_events,
        count(DISTINCT policy_id) FILTER (is_valid AND event_type <> 'claim') AS mart_policy_status,
        count(DISTINCT (event_date, product_type))
            FILTER (is_valid AND event_type = 'renewal') AS mart_renewals_daily
    FROM {{checked_rows}}
)
UNPIVOT counts ON COLUMNS(*) INTO NAME table_name VALUE row_count
