SELECT table_name, missing_id, column_name, count(*) AS row_count
FROM (
    SELECT 'staged_images' AS table_name, breed_id AS missing_id, 'breed_id' AS column_name
    FROM staged_images ANTI JOIN staged_breeds USING (breed_id)
    UNION ALL
    SELECT 'staged_splits', image_id, 'image_id' FROM staged_splits ANTI JOIN staged_images USING (image_id)
    UNION ALL
    SELECT 'staged_boxes', image_id, 'image_id' FROM staged_boxes ANTI JOIN staged_images USING (image_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
