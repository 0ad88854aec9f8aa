SELECT * FROM {{row_issues}} WHERE issue = 'invalid_coverage_amount'
