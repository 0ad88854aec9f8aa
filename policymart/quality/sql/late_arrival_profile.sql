WITH landed AS (
    SELECT cast(date_trunc('month', make_timestamp(epoch_us(landed_at))) AS DATE) AS landing_month,
        (epoch_us(landed_at) - epoch_us(event_timestamp)) / 86400e6 AS delay,
        event_timestamp < max(event_timestamp) OVER (
            PARTITION BY policy_id ORDER BY epoch_us(landed_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS overtaken
    FROM {{valid_rows}}
)
SELECT landing_month, count(*) AS event_count, count(*) FILTER (delay < 0) AS future_count,
    count(*) FILTER (delay > 14) AS late_count, median(delay) AS median_delay_days,
    count(*) FILTER (overtaken) AS out_of_order_count
FROM landed
GROUP BY landing_month
