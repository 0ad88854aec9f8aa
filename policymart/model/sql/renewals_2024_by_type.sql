SELECT row_number() OVER (ORDER BY renewal_count DESC, policy_type) AS row_no, *
FROM (
    SELECT coalesce(product_type, 'unknown') AS policy_type, count(*) AS renewal_count
    FROM {{filter_time_range}}
    WHERE event_type = 'renewal'
    GROUP BY product_type
)
