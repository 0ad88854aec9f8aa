WITH events AS (SELECT * FROM {{valid_rows}} WHERE event_date < DATE '2025-07-01'),
starts AS (
    SELECT * FROM events
    WHERE event_type = 'purchase'
    QUALIFY event_no = min(event_no) OVER (PARTITION BY policy_id)
),
lives AS (
    SELECT starts.product_type, min(ends.event_date) AS ended_on,
        cast(coalesce(ended_on, DATE '2025-07-01') - starts.event_date AS INT) AS duration_days
    FROM starts LEFT JOIN events AS ends
        ON starts.policy_id = ends.policy_id
        AND ends.event_type = 'cancellation' AND ends.event_no > starts.event_no
    GROUP BY starts.policy_id, starts.product_type, starts.event_date
),
steps AS (
    SELECT product_type, duration_days,
        cast(sum(count(*)) OVER (PARTITION BY product_type ORDER BY duration_days DESC) AS BIGINT)
            AS at_risk,
        count(ended_on) AS cancelled
    FROM lives
    GROUP BY product_type, duration_days
)
SELECT *, product(1 - cancelled / at_risk) OVER (PARTITION BY product_type ORDER BY duration_days)
    AS survival
FROM steps
WHERE cancelled > 0
