SELECT cast(month(event_date) AS INT) AS month_no, product_type,
    count(*) FILTER (year(event_date) = 2024) AS renewal_count,
    count(*) FILTER (year(event_date) = 2023) AS prior_count,
    renewal_count / nullif(prior_count, 0) AS count_ratio,
    median(premium_amount) FILTER (year(event_date) = 2024) AS median_premium,
    median(premium_amount) FILTER (year(event_date) = 2023) AS prior_median
FROM {{valid_rows}}
WHERE event_type = 'renewal' AND year(event_date) IN (2023, 2024)
GROUP BY month_no, product_type
