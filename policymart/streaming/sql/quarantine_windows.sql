WITH landed AS (
    SELECT is_valid,
        cast(make_timestamp(epoch_us(landed_at)) AS DATE) - cast(unnest(range(7)) AS INT)
            AS window_start
    FROM {{checked_rows}}
)
SELECT window_start, count(*) AS raw_count, count(*) FILTER (NOT is_valid) AS quarantine_count,
    quarantine_count / raw_count AS quarantine_rate,
    raw_count >= 20 AND quarantine_count * 5 > raw_count AS alert
FROM landed
GROUP BY window_start
