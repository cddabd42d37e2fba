WITH
    declared AS (
        SELECT table_name, column_name, data_type = 'BIGINT' AS is_number
        FROM information_schema.columns
        WHERE table_name IN ('breeds', 'images', 'dataset_split', 'bounding_boxes')
    ),
    cells AS (
        SELECT *, if(is_number, try_cast(value_text AS BIGINT), NULL) AS number
        FROM declared LEFT JOIN ({catalog_cells}) c USING (table_name, column_name)
    )
SELECT
    table_name, column_name,
    count(row_id) AS row_count,
    count(row_id) - count(value_text) AS null_count,
    count(DISTINCT value_text) AS distinct_count,
    coalesce(min(number)::VARCHAR, min(value_text)) AS min_value,
    coalesce(max(number)::VARCHAR, max(value_text)) AS max_value
FROM cells
GROUP BY table_name, column_name
