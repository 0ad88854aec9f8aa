SELECT field_name, field_value, count(*) AS row_count
FROM raw_events UNPIVOT (field_value FOR field_name IN (customer_id, policy_id))
GROUP BY field_name, field_value
