WITH delivered AS (
    SELECT 1 AS run_no, * FROM {{checked_rows}}
    UNION ALL
    SELECT if(min(landed_at) OVER (PARTITION BY source_file)
            < TIMESTAMPTZ '2025-08-15 00:00:00+00', 2, 3), *
    FROM (WITH raw_events AS (SELECT * FROM raw_events_next) SELECT * FROM {{checked_rows}})
),
versions AS (SELECT *, max(run_no) OVER (PARTITION BY source_file) AS last_run FROM delivered),
runs (run, run_id) AS (VALUES (1, 'first'), (2, 'second'), (3, 'third')),
seen AS (
    SELECT *, run_no = last_run OR last_run > run AS is_stored
    FROM runs LEFT JOIN versions ON run_no <= run
),
deciding AS (
    SELECT run, customer_id, event_type FROM seen
    WHERE is_stored AND is_valid AND event_type <> 'claim'
    QUALIFY row_number() OVER (
        PARTITION BY run, policy_id ORDER BY event_timestamp DESC, source_file DESC, source_pos DESC
    ) = 1
)
SELECT run_id,
    count(DISTINCT source_file) FILTER (run_no = run) AS file_count,
    count(*) FILTER (run_no = run AND is_valid) AS clean_count,
    count(*) FILTER (run_no = run AND NOT is_valid) AS quarantine_count,
    count(*) FILTER (run_no < run AND last_run = run AND is_valid) AS removed_count,
    count(*) FILTER (is_stored AND is_valid) AS fact_rows,
    count(*) FILTER (is_stored AND NOT is_valid) AS quarantine_rows,
    count(DISTINCT policy_id) FILTER (is_valid) AS policy_rows,
    count(DISTINCT (event_date, product_type))
        FILTER (is_stored AND is_valid AND event_type = 'renewal') AS daily_rows,
    (
        SELECT count(DISTINCT customer_id) FROM deciding
        WHERE deciding.run = seen.run AND deciding.event_type <> 'cancellation'
    ) AS active_customers,
    count(*) FILTER (is_valid) AS last_event_sk
FROM seen
GROUP BY run, run_id
