SELECT * FROM (
    SELECT 'preview_breeds' AS report, row_number() OVER (ORDER BY breed_id) AS row_no, breed_id::VARCHAR AS subject,
        NULL::BIGINT AS image_count, NULL::DOUBLE AS avg_bbox_area
    FROM breeds
    UNION ALL
    SELECT 'preview_images', row_number() OVER (ORDER BY image_id), image_id::VARCHAR, NULL, NULL FROM images
    UNION ALL
    SELECT 'preview_splits', row_number() OVER (ORDER BY image_id), image_id::VARCHAR, NULL, NULL FROM dataset_split
    UNION ALL
    SELECT 'preview_boxes', row_number() OVER (ORDER BY bbox_id), bbox_id::VARCHAR, NULL, NULL FROM bounding_boxes
    UNION ALL
    SELECT 'image_listing', row_number() OVER (ORDER BY image_id), relative_path, NULL, NULL
    FROM images JOIN breeds USING (breed_id)
    UNION ALL
    SELECT 'split_summary', row_number() OVER (ORDER BY split), split, image_count, avg_bbox_area
    FROM ({split_summary})
    UNION ALL
    SELECT 'breed_summary_top', row_number() OVER (ORDER BY total_images DESC, breed_name, breed_id),
        synset, total_images, avg_bbox_area
    FROM ({breed_summary})
)
WHERE row_no <= 100
