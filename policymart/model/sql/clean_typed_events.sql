WITH candidates AS {{handed_over_rows}}
SELECT * EXCLUDE (sales_channel) FROM {{rule_verdicts}}
