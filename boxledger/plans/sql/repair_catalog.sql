SELECT 'images' AS table_name, image_id AS row_id, 'updated' AS action,
    concat_ws(
        ',',
        CASE WHEN b.breed_id <> i.breed_id THEN 'breed_id' END,
        CASE WHEN split_part(relative_path, '/', -1) <> file_name THEN 'file_name' END
    ) AS changed_columns
FROM images i LEFT JOIN breeds b ON synset = regexp_extract(relative_path, '^[^/-]*')
WHERE changed_columns <> ''
UNION ALL
SELECT 'bounding_boxes', bbox_id, 'deleted', NULL
FROM bounding_boxes
QUALIFY bbox_id > min(bbox_id) OVER (PARTITION BY image_id, xmin, ymin, xmax, ymax, source)
