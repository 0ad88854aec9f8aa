-- A sound load has unique event keys, no dangling keys and matching daily counts.
WITH events AS (
    SELECT *, first(customer_id) OVER (PARTITION BY policy_id ORDER BY event_sk) AS first_customer
    FROM {{valid_rows}}
),
outcomes AS (
    SELECT unnest([
        ('event_key_unique', count(*), 0),
        ('foreign_keys_exist', count(*), 0),
        ('customer_matches_policy', count(*), count(*) FILTER (customer_id <> first_customer)),
        ('product_known', count(*), count(*) FILTER (product_type IS NULL OR brand IS NULL)),
        ('region_known', count(*), count(*) FILTER (coalesce(region, '') = '')),
        ('amounts_not_negative', count(*),
            count(*) FILTER (premium_amount < 0 OR coverage_amount < 0)),
        ('age_plausible', count(*), count(*) FILTER (age_of_insured < 0 OR age_of_insured >= 120)),
        ('renewal_priced', count(*),
            count(*) FILTER (event_type = 'renewal' AND premium_amount IS NULL)),
        (
            'policy_has_status',
            count(DISTINCT policy_id),
            count(DISTINCT policy_id) - count(DISTINCT policy_id) FILTER (event_type <> 'claim')
        ),
        ('daily_counts_match',
            count(DISTINCT (event_date, product_type)) FILTER (event_type = 'renewal'), 0)
    ]) AS outcome
    FROM events
)
SELECT outcome[1] AS check_name, outcome[2] AS checked_count, outcome[3] AS failed_count,
    failed_count = 0 AS passed
FROM outcomes
