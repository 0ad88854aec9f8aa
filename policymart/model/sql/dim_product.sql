SELECT product_type, brand,
    row_number() OVER (ORDER BY product_type NULLS LAST, brand NULLS LAST) AS product_sk
FROM {{valid_rows}}
GROUP BY product_type, brand
