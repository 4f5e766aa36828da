SELECT table_name, row_count FROM ({{table_shape}})
