SELECT product_type, coalesce(product_type, 'unknown') AS policy_type, count(*) AS event_count
FROM {{clean_events}}
GROUP BY product_type
