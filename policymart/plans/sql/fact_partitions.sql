SELECT cast(floor(sqrt((event_sk - 1) / 100000)) AS INT) AS segment, event_type,
    cast(year(event_date) AS INT) AS event_year,
    count(*) AS row_count, min(event_date) AS first_date, max(event_date) AS last_date
FROM {{valid_rows}}
GROUP BY ALL
