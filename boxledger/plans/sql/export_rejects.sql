WITH
    long_breeds AS (SELECT breed_id FROM breeds WHERE length(synset) > 64 OR length(breed_name) > 255),
    lost_images AS (
        SELECT image_id, length(relative_path) > 512 OR length(file_name) > 255 AS is_long
        FROM images
        WHERE is_long OR breed_id IN (FROM long_breeds)
    ),
    lost(table_name, row_id, is_long) AS (
        SELECT 'breeds', breed_id, true FROM long_breeds
        UNION ALL
        SELECT 'images', image_id, is_long FROM lost_images
        UNION ALL
        SELECT 'dataset_split', image_id, false FROM dataset_split SEMI JOIN lost_images USING (image_id)
        UNION ALL
        SELECT 'bounding_boxes', bbox_id, length(source) > 64
        FROM bounding_boxes
        WHERE length(source) > 64 OR image_id IN (SELECT image_id FROM lost_images)
    )
SELECT table_name, row_id, if(is_long, 'too_long', 'parent_rejected') AS reason FROM lost
