SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_sk
FROM {{valid_rows}}
GROUP BY customer_id
