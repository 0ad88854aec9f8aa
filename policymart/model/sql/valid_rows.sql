-- The clean events, each with its number in input order and in event order.
SELECT *,
    row_number() OVER (ORDER BY source_file, source_pos) AS event_sk,
    row_number() OVER (ORDER BY event_timestamp, source_file, source_pos) AS event_no,
    event_type IN ('purchase', 'renewal') AS activates
FROM {{checked_rows}}
WHERE is_valid
