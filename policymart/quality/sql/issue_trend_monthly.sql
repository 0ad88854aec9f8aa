WITH landed AS (
    SELECT source_file, source_pos,
        cast(date_trunc('month', make_timestamp(epoch_us(landed_at))) AS DATE) AS landing_month,
        count(*) OVER (PARTITION BY landing_month) AS month_rows
    FROM raw_events
)
SELECT landing_month, issue, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
    count(*) / max(month_rows) AS share
FROM {{row_issues}} JOIN landed USING (source_file, source_pos)
GROUP BY landing_month, issue
