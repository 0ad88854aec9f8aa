WITH events AS (
    SELECT *,
        max(event_no) FILTER (event_type <> 'claim') OVER (PARTITION BY policy_id) AS deciding_no
    FROM {{valid_rows}}
)
SELECT customer_id, count(DISTINCT policy_id) AS policy_count,
    count(*) FILTER (activates AND event_no = deciding_no) AS active_policy_count,
    count(*) FILTER (event_type = 'renewal') AS renewal_count,
    count(*) FILTER (event_type = 'cancellation') AS cancellation_count,
    count(*) FILTER (event_type = 'claim') AS claim_count,
    coalesce(sum(premium_amount) FILTER (activates), 0) AS premium_total,
    min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at,
    any_value(region ORDER BY event_no DESC) AS latest_region
FROM events
GROUP BY customer_id
