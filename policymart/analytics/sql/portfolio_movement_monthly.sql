WITH spells AS (
    SELECT product_type, spell_no, date_trunc('month', started_at) AS started,
        date_trunc('month', ended_at) AS ended,
        make_date(2024, unnest(range(1, 13)), 1) AS report_month
    FROM {{dim_policy}} LEFT JOIN {{policy_active_spells}} USING (policy_id)
)
SELECT report_month, product_type,
    count(*) FILTER (started < report_month AND (ended IS NULL OR ended >= report_month))
        AS opening_count,
    count(*) FILTER (started = report_month AND spell_no = 1) AS new_count,
    count(*) FILTER (started = report_month AND spell_no > 1) AS reactivated_count,
    count(*) FILTER (ended = report_month) AS cancelled_count,
    opening_count + new_count + reactivated_count - cancelled_count AS closing_count,
    cancelled_count / nullif(opening_count, 0) AS churn_rate
FROM spells
GROUP BY report_month, product_type
