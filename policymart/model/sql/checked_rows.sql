-- Every row of raw_events, typed and validated.
WITH candidates AS {{typed_rows}}
SELECT * FROM {{rule_verdicts}}
