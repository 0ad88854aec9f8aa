WITH claims AS (
    SELECT cast(date_trunc('month', event_timestamp) AS DATE) AS claim_month,
        greatest(datediff('month', claim_month, make_timestamp(min(epoch_us(landed_at)))), 0)
            AS lag,
        datediff('month', claim_month, DATE '2025-06-01') AS age
    FROM {{valid_rows}}
    WHERE event_type = 'claim' AND landed_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
        AND event_date < DATE '2025-07-01'
    GROUP BY policy_id, customer_id, event_timestamp
),
factors AS (
    SELECT step, count(*) FILTER (lag <= step) / nullif(count(*) FILTER (lag < step), 0) AS factor
    FROM (
        SELECT lag, unnest(range(1, age + 1)) AS step FROM claims
        WHERE age <= (SELECT max(age - lag) FROM claims)
    )
    GROUP BY step
),
months AS (SELECT claim_month, age, count(*) AS reported_claims FROM claims GROUP BY ALL)
SELECT claim_month, reported_claims, coalesce(product(factor), 1) AS development_factor,
    reported_claims * (development_factor - 1) AS unreported_claims
FROM months LEFT JOIN factors ON step > age
GROUP BY claim_month, reported_claims
