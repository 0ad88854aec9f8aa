WITH files AS (
    SELECT source_file, count(*) AS raw_count, count(*) FILTER (NOT is_valid) AS quarantine_count
    FROM {{checked_rows}}
    GROUP BY source_file
),
commonest AS (
    SELECT source_file, issue AS top_issue
    FROM {{row_issues}}
    GROUP BY source_file, issue
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, issue) = 1
)
SELECT files.*, quarantine_count / raw_count AS quarantine_rate, top_issue,
    raw_count >= 20 AND quarantine_count * 5 > raw_count AS alert
FROM files LEFT JOIN commonest USING (source_file)
