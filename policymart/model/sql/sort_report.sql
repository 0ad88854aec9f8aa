SELECT 'active_customers' AS report, cast(1 AS BIGINT) AS row_no,
    cast(NULL AS VARCHAR) AS policy_type, cast(NULL AS DATE) AS event_date,
    active_customer_count AS total, cast(NULL AS DOUBLE) AS median_premium
FROM {{active_customers}}
UNION ALL
SELECT 'renewals_2024_by_type', row_no, policy_type, NULL, renewal_count, NULL
FROM {{renewals_2024_by_type}}
UNION ALL
SELECT 'median_auto_renewal_by_day', row_no, NULL, event_date, renewal_count, median_premium
FROM {{median_auto_renewal_by_day}}
