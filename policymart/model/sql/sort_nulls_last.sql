SELECT *, row_number() OVER (ORDER BY event_date, product_type NULLS LAST) AS row_no
FROM {{mart_renewals_daily}}
