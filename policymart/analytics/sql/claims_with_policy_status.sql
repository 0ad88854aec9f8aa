WITH events AS {{valid_rows}},
decisions AS (
    SELECT * FROM events
    WHERE event_type <> 'claim'
    QUALIFY event_no = max(event_no) OVER (PARTITION BY policy_id, event_timestamp)
)
SELECT claims.source_file, claims.source_pos, claims.policy_id,
    claims.event_timestamp AS claimed_at,
    CASE decisions.activates WHEN true THEN 'active' WHEN false THEN 'inactive' ELSE 'unknown' END
        AS status_at_claim,
    decisions.event_timestamp AS decided_at,
    CASE WHEN decisions.activates THEN decisions.coverage_amount END AS coverage_in_force
FROM (FROM events WHERE event_type = 'claim') AS claims
ASOF LEFT JOIN decisions
    ON claims.policy_id = decisions.policy_id
        AND claims.event_timestamp >= decisions.event_timestamp
