WITH RECURSIVE starts AS MATERIALIZED (
    SELECT * FROM {{valid_rows}}
    WHERE event_type = 'purchase'
    QUALIFY event_no = min(event_no) OVER (PARTITION BY policy_id)
),
ended AS (
    SELECT latest.*, starts.event_timestamp AS started_at
    FROM {{latest_per_policy}} AS latest JOIN starts USING (policy_id)
    WHERE latest.event_type = 'cancellation'
),
links AS MATERIALIZED (
    SELECT starts.policy_id, starts.event_timestamp AS started_at,
        first(ended.policy_id ORDER BY ended.event_timestamp DESC, ended.policy_id)
            AS predecessor_id
    FROM starts LEFT JOIN ended
        ON starts.customer_id = ended.customer_id AND starts.product_type = ended.product_type
        AND ended.started_at < starts.event_timestamp
        AND ended.event_timestamp BETWEEN starts.event_timestamp - INTERVAL 30 DAY
            AND starts.event_timestamp
    GROUP BY ALL
),
chains AS (
    SELECT policy_id, predecessor_id, policy_id AS root_policy_id, started_at AS root_started_at,
        0 AS depth
    FROM links
    WHERE predecessor_id IS NULL
    UNION ALL
    SELECT links.policy_id, links.predecessor_id, root_policy_id, root_started_at, depth + 1
    FROM links JOIN chains ON links.predecessor_id = chains.policy_id
)
SELECT * FROM chains
