SELECT * FROM {{row_issues}} WHERE issue = 'invalid_event_timestamp'
