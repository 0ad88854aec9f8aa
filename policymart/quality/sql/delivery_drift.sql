WITH sides AS (
    SELECT 'base' AS side, * FROM {{valid_rows}}
    UNION ALL
    SELECT 'next', * FROM {{next_valid_rows}}
),
counts AS (
    SELECT field_name, field_value,
        count(*) FILTER (side = 'base') AS base_count, count(*) FILTER (side = 'next') AS next_count
    FROM sides
    UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (event_type, product_type, brand, region))
    GROUP BY ALL
),
shares AS (
    SELECT *,
        base_count / greatest(sum(base_count) OVER (PARTITION BY field_name), 1) AS base_share,
        next_count / greatest(sum(next_count) OVER (PARTITION BY field_name), 1) AS next_share
    FROM counts
)
SELECT *, sum(abs(base_share - next_share)) OVER (PARTITION BY field_name) / 2 AS field_distance
FROM shares
