WITH instants AS (
    SELECT policy_id, event_timestamp, count(*) AS claims,
        event_timestamp - INTERVAL 7 DAY
            > lag(event_timestamp) OVER (PARTITION BY policy_id ORDER BY event_timestamp)
                AS starts_run
    FROM {{valid_rows}}
    WHERE event_type = 'claim'
    GROUP BY policy_id, event_timestamp
),
runs AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY policy_id ORDER BY event_timestamp)
        AS run_no
    FROM instants
)
SELECT policy_id, min(event_timestamp) AS first_claim_at, max(event_timestamp) AS last_claim_at,
    cast(sum(claims) AS BIGINT) AS claim_count
FROM runs
GROUP BY policy_id, run_no
HAVING claim_count >= 3
