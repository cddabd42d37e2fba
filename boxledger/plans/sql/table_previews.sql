SELECT table_name, row_id, column_name, value_text
FROM ({catalog_cells})
QUALIFY dense_rank() OVER (PARTITION BY table_name ORDER BY row_id) <= 100
