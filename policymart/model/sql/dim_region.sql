SELECT region, row_number() OVER (ORDER BY region) AS region_sk
FROM {{valid_rows}}
WHERE region IS NOT NULL
GROUP BY region
