SELECT row_number() OVER (ORDER BY event_date) AS row_no, * EXCLUDE (product_type)
FROM {{mart_renewals_daily}}
WHERE product_type = 'auto'
