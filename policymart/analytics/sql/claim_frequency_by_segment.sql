WITH exposure AS (
    SELECT policy_id,
        sum(greatest(
            epoch_us(least(ended_at, TIMESTAMP '2025-01-01'))
                - epoch_us(greatest(started_at, TIMESTAMP '2024-01-01')),
            0
        )) / 86400e6 / 366 AS exposed
    FROM {{policy_active_spells}}
    GROUP BY policy_id
),
claims AS (
    SELECT policy_id, count(*) AS claimed
    FROM {{filter_time_range}}
    WHERE event_type = 'claim'
    GROUP BY policy_id
)
SELECT product_type, region, count(*) FILTER (exposed > 0) AS exposed_policies,
    coalesce(sum(exposed), 0) AS exposure_years,
    cast(coalesce(sum(claimed), 0) AS BIGINT) AS claim_count,
    claim_count / nullif(exposure_years, 0) AS claim_frequency
FROM {{dim_policy}} LEFT JOIN exposure USING (policy_id) LEFT JOIN claims USING (policy_id)
GROUP BY product_type, region
HAVING exposure_years > 0 OR claim_count > 0
