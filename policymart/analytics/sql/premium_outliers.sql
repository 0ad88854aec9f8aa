WITH written AS (
    SELECT source_file, source_pos, policy_id, product_type,
        cast(year(event_date) AS INT) AS event_year, premium_amount,
        quantile_cont(premium_amount, 0.25) OVER peers AS q1,
        quantile_cont(premium_amount, 0.75) OVER peers AS q3
    FROM {{valid_rows}}
    WHERE activates
    WINDOW peers AS (PARTITION BY product_type, year(event_date))
)
SELECT *, if(premium_amount < q1, 'low', 'high') AS side
FROM written
WHERE premium_amount NOT BETWEEN q1 - 3 * (q3 - q1) - 0.001 AND q3 + 3 * (q3 - q1) + 0.001
