WITH events AS {{valid_rows}}
SELECT claims.source_file, claims.source_pos, policy_id, claims.customer_id,
    claims.event_timestamp AS claimed_at, max(purchases.event_timestamp) AS purchased_at
FROM events AS claims JOIN events AS purchases USING (policy_id)
WHERE claims.event_type = 'claim' AND purchases.event_type = 'purchase'
    AND purchases.event_timestamp BETWEEN claims.event_timestamp - INTERVAL 30 DAY
        AND claims.event_timestamp
GROUP BY ALL
