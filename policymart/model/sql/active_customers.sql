SELECT count(DISTINCT customer_id) FILTER (status = 'active') AS active_customer_count
FROM {{status_rows}}
