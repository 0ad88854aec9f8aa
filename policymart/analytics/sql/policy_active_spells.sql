-- The events up to and including each cancellation form a spell if any of them activates.
WITH stretches AS (
    SELECT *, count(*) FILTER (NOT activates) OVER (
        PARTITION BY policy_id ORDER BY event_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS stretch
    FROM {{valid_rows}}
    WHERE event_type <> 'claim'
)
SELECT policy_id, row_number() OVER (PARTITION BY policy_id ORDER BY stretch) AS spell_no,
    min(event_timestamp) AS started_at, max(event_timestamp) FILTER (NOT activates) AS ended_at,
    arg_min(event_type, event_no) AS opened_by,
    count(*) FILTER (event_type = 'renewal') AS renewal_count
FROM stretches
GROUP BY policy_id, stretch
HAVING bool_or(activates)
