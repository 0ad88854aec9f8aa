WITH earlier AS {{status_rows}},
later AS (WITH raw_events AS {{merged_input}} SELECT * FROM {{status_rows}})
SELECT policy_id, earlier.status AS previous_status, later.* EXCLUDE (policy_id),
    CASE
        WHEN earlier.status IS NULL THEN 'inserted'
        WHEN later.status IS NULL THEN 'deleted'
        WHEN earlier <> later THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM earlier FULL JOIN later USING (policy_id)
