SELECT source_file, source_pos, region, region_sk FROM {{keyed_rows}}
