SELECT dimension, natural_key, brand,
    max(surrogate_key) FILTER (build = 'old') AS old_sk,
    max(surrogate_key) FILTER (build = 'new') AS new_sk
FROM (
    SELECT 'old' AS build, * FROM {{surrogate_keys}}
    UNION ALL
    (WITH raw_events AS {{merged_input}} SELECT 'new', * FROM {{surrogate_keys}})
)
GROUP BY ALL
