-- Every row of raw_events with its fields typed.
WITH cut AS (
    SELECT *,
        regexp_extract(
            event_timestamp,
            '^ *(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{1,9}))?)?'
                || '(?:Z|([+-])(\d\d)(?::?([0-5]\d))?)?)? *$',
            ['day', 'hh', 'mm', 'ss', 'fraction', 'sign', 'zone_hh', 'zone_mm']
        ) AS part,
        coalesce(try_cast(part['zone_hh'] AS INT), 0) * 60
            + coalesce(try_cast(part['zone_mm'] AS INT), 0) AS zone_minutes,
        [
            CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(trim(text, ' ') AS DOUBLE))
            THEN try_cast(trim(text, ' ') AS DOUBLE) END
            FOR text IN [premium_amount, coverage_amount, age_of_insured]
        ] AS numbers
    FROM raw_events
),
-- Each distinct dictionary text, rewritten token by token into JSON.
rewritten AS (
    SELECT policy_type,
        array_to_string([
            CASE
                WHEN token = 'None' THEN 'null'
                WHEN token IN ('True', 'False') THEN lower(token)
                WHEN length(token) > 1 AND token[1] IN ('''', '"')
                    THEN '"' || coalesce(array_to_string([
                    CASE piece WHEN '\''' THEN '''' WHEN '"' THEN '\"' ELSE piece END
                    FOR piece IN regexp_extract_all(token[2:-2], '(?s)\\.|"|[^"\\]+')
                ], ''), '') || '"'
                WHEN lower(token) IN ('nan', 'inf', 'infinity') OR token LIKE ',_%' THEN '?'
                ELSE token
            END
            FOR token IN regexp_extract_all(
                regexp_replace(policy_type, ',\s*\}\s*$', '}'),
                '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[A-Za-z]+|,\s*[\]}]|.'
            )
        ], '') AS text
    FROM (SELECT DISTINCT policy_type FROM raw_events)
),
entries AS (
    SELECT policy_type,
        unnest(json_keys(text)) AS key,
        generate_subscripts(json_keys(text), 1) AS place,
        unnest(json_extract(text, '$.*')) AS value
    FROM (SELECT policy_type, CASE WHEN json_valid(text) THEN text END AS text FROM rewritten)
),
products AS (
    SELECT policy_type,
        last(named ORDER BY place) FILTER (key = 'type') AS product_type,
        last(named ORDER BY place) FILTER (key = 'brand') AS brand
    FROM (
        SELECT *,
            CASE WHEN json_type(value) <> 'BOOLEAN' AND (value ->> '$') NOT IN ('None', 'null')
            THEN value ->> '$' END AS named
        FROM entries
    )
    GROUP BY policy_type
),
typed AS (
    SELECT cut.* EXCLUDE (part, zone_minutes, numbers) REPLACE (
            CASE WHEN zone_minutes <= 18 * 60 AND part.day NOT LIKE '0000%' THEN
                try_cast(part.day AS DATE)
                + to_hours(coalesce(try_cast(part.hh AS INT), 0))
                + to_minutes(coalesce(try_cast(part.mm AS INT), 0))
                + to_microseconds(cast(part.ss || rpad(part.fraction, 6, '0') AS BIGINT))
                + to_minutes(CASE part.sign WHEN '-' THEN zone_minutes ELSE -zone_minutes END)
            END AS event_timestamp,
            numbers[1] AS premium_amount,
            numbers[2] AS coverage_amount,
            numbers[3] AS age_of_insured
        ),
        product_type,
        brand
    FROM cut LEFT JOIN products USING (policy_type)
)
SELECT *, cast(event_timestamp AS DATE) AS event_date FROM typed
