SELECT source_file, source_pos, customer_id, customer_sk FROM {{keyed_rows}}
