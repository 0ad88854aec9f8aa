SELECT source_file, source_pos, product_type, brand, product_sk FROM {{keyed_rows}}
