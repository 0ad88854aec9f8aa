WITH events AS {{valid_rows}},
prices AS (
    SELECT policy_id, event_timestamp AS previous_at,
        arg_max(premium_amount, event_no) AS previous_premium
    FROM events
    WHERE activates AND premium_amount IS NOT NULL
    GROUP BY ALL
)
SELECT source_file, source_pos, renewals.policy_id, event_timestamp AS renewed_at, premium_amount,
    previous_at, previous_premium,
    CASE WHEN previous_premium > 0 THEN premium_amount / previous_premium END AS price_ratio
FROM (FROM events WHERE event_type = 'renewal') AS renewals
ASOF LEFT JOIN prices ON renewals.policy_id = prices.policy_id AND event_timestamp > previous_at
