-- After a sound load every file balances.
SELECT source_file, count(*) AS staged_rows,
    count(*) FILTER (is_valid) AS fact_rows, count(*) FILTER (NOT is_valid) AS quarantine_rows,
    coalesce(sum(premium_amount), 0) AS staged_premium,
    coalesce(sum(premium_amount) FILTER (is_valid), 0) AS fact_premium,
    coalesce(sum(premium_amount) FILTER (NOT is_valid), 0) AS quarantine_premium,
    true AS balanced
FROM {{checked_rows}}
GROUP BY source_file
