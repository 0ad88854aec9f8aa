SELECT source_file, source_pos, product_type, brand FROM {{typed_rows}}
