SELECT * FROM {{warehouse_load}}
