WITH earlier AS {{mart_renewals_daily}},
later AS (WITH raw_events AS {{merged_input}} SELECT * FROM {{mart_renewals_daily}})
SELECT later.*, coalesce(earlier.renewal_count, 0) AS previous_count,
    earlier.median_premium AS previous_median
FROM later LEFT JOIN earlier
    ON later.event_date = earlier.event_date
    AND later.product_type IS NOT DISTINCT FROM earlier.product_type
