SELECT 'dim_customer' AS dimension, * FROM {{dim_customer}}
UNION ALL BY NAME SELECT 'dim_product' AS dimension, * FROM {{dim_product}}
UNION ALL BY NAME SELECT 'dim_region' AS dimension, * FROM {{dim_region}}
UNION ALL BY NAME SELECT 'dim_policy' AS dimension, * FROM {{dim_policy}}
