WITH months AS (
    SELECT make_date(2024, month_no, 1) AS report_month FROM range(1, 13) AS numbers(month_no)
),
holders AS (
    SELECT report_month, customer_id,
        bool_or(event_date <= last_day(report_month) AND last_day(report_month) < next_date)
            AS active,
        bool_or(event_date < report_month AND report_month <= next_date) AS was_active
    FROM months LEFT JOIN {{standing_rows}} ON activates AND event_date <= last_day(report_month)
    GROUP BY ALL
)
SELECT report_month, count(*) FILTER (active) AS active_customers,
    count(*) FILTER (active AND NOT was_active) AS gained_customers,
    count(*) FILTER (was_active AND NOT active) AS lost_customers
FROM holders
GROUP BY report_month
