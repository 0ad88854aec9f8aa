SELECT cast(grouping(event_year, product_type, brand, region) AS INT) AS rollup_level,
    event_year, product_type, brand, region,
    count(*) AS event_count, count(DISTINCT customer_id) AS customer_count,
    sum(premium_amount) AS premium_total, avg(premium_amount) AS premium_mean
FROM (SELECT *, cast(year(event_date) AS INT) AS event_year FROM {{valid_rows}} WHERE activates)
GROUP BY CUBE (event_year, product_type, brand, region)
HAVING event_count > 0
