SELECT * FROM ${flattened} WHERE regexp_full_match(table_suffix, '[0-9]{8}')
