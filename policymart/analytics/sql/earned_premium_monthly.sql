WITH terms AS (
    SELECT *, least(next_date - event_date, 365) AS term_days,
        make_date(2024, unnest(range(1, 13)), 1) AS report_month
    FROM {{standing_rows}}
    WHERE activates AND premium_amount IS NOT NULL
),
shares AS (
    SELECT *,
        least(last_day(report_month) + 1 - event_date, term_days)
            - greatest(report_month - event_date, 0) AS days_in_month
    FROM terms
)
SELECT report_month, product_type, count(*) AS term_count,
    sum(premium_amount * days_in_month / term_days) AS earned_premium
FROM shares
WHERE days_in_month > 0
GROUP BY ALL
