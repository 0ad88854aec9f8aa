SELECT DISTINCT event_date, product_type,
    count(*) OVER recent AS renewal_count_28d,
    median(premium_amount) OVER recent AS median_premium_28d
FROM {{valid_rows}}
WHERE event_type = 'renewal'
WINDOW recent AS (
    PARTITION BY product_type ORDER BY event_date RANGE BETWEEN INTERVAL 27 DAY PRECEDING
        AND CURRENT ROW
)
