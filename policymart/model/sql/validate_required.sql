SELECT * FROM {{row_issues}} WHERE issue LIKE 'missing%'
