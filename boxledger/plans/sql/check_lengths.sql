WITH texts(table_name, column_name, row_id, content, max_chars) AS (
    SELECT 'staged_breeds', 'synset', breed_id, synset, 64 FROM staged_breeds
    UNION ALL SELECT 'staged_breeds', 'breed_name', breed_id, breed_name, 255 FROM staged_breeds
    UNION ALL SELECT 'staged_images', 'file_name', image_id, file_name, 255 FROM staged_images
    UNION ALL SELECT 'staged_images', 'relative_path', image_id, relative_path, 512 FROM staged_images
    UNION ALL SELECT 'staged_boxes', 'source', bbox_id, source, 64 FROM staged_boxes
)
SELECT table_name, column_name, row_id, length(content)::INTEGER AS char_count, max_chars
FROM texts
WHERE char_count > max_chars
