SELECT * FROM {{sort_report}}
