SELECT event_date, product_type, count(*) AS renewal_count, median(premium_amount) AS median_premium
FROM {{valid_rows}}
WHERE event_type = 'renewal'
GROUP BY ALL
