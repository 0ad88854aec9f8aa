WITH standing AS {{standing_rows}},
cohorts AS (
    SELECT policy_id, cast(date_trunc('month', min(event_date)) AS DATE) AS cohort_month
    FROM standing
    WHERE event_type = 'purchase' AND event_date < DATE '2025-07-01'
    GROUP BY policy_id
),
followed AS (
    SELECT *, last_day(cohort_month + to_months(months_since)) AS month_end
    FROM (
        SELECT *, cast(unnest(range(datediff('month', cohort_month, DATE '2025-07-01'))) AS INT)
            AS months_since
        FROM cohorts
    )
)
SELECT cohort_month, months_since, count(*) AS cohort_size, count(*) FILTER (activates) AS retained,
    retained / cohort_size AS retention
FROM followed JOIN standing USING (policy_id)
WHERE event_date <= month_end AND month_end < next_date
GROUP BY cohort_month, months_since
