WITH holdings AS (
    SELECT customer_id, product_type, count(*) OVER (PARTITION BY product_type) AS holders,
        count(DISTINCT customer_id) OVER () AS all_holders
    FROM {{latest_per_policy}}
    WHERE event_type <> 'cancellation' AND product_type IS NOT NULL
    GROUP BY customer_id, product_type
)
SELECT a.product_type AS product_a, b.product_type AS product_b,
    max(a.holders) AS holders_a, count(*) AS holders_both, holders_both / holders_a AS confidence,
    confidence / max(b.holders / b.all_holders) AS lift
FROM holdings AS a JOIN holdings AS b USING (customer_id)
WHERE a.product_type <> b.product_type
GROUP BY product_a, product_b
