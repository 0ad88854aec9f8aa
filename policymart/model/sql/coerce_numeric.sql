SELECT source_file, source_pos, premium_amount, coverage_amount, age_of_insured FROM {{typed_rows}}
