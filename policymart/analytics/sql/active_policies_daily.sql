WITH policies AS {{dim_policy}},
calendar AS (
    SELECT product_type, DATE '2024-01-01' + cast(unnest(range(366)) AS INT) AS report_date
    FROM (SELECT DISTINCT product_type FROM policies)
),
in_force AS (
    SELECT policies.product_type, event_date, next_date
    FROM {{standing_rows}} JOIN policies USING (policy_id)
    WHERE activates
)
SELECT report_date, calendar.product_type, count(event_date) AS active_policies
FROM calendar LEFT JOIN in_force
    ON calendar.product_type IS NOT DISTINCT FROM in_force.product_type
    AND event_date <= report_date AND report_date < next_date
GROUP BY ALL
