WITH statements AS (
    SELECT 'breeds' AS table_name, breed_id AS row_id, 'breed_id, class_label, synset, breed_name' AS column_names,
        [breed_id::VARCHAR, class_label::VARCHAR]
        || ['''' || replace(text, '''', '''''') || '''' FOR text IN [synset, breed_name]] AS literals
    FROM breeds
    UNION ALL
    SELECT 'images', image_id, 'image_id, breed_id, relative_path, file_name, width, height',
        [image_id, breed_id]::VARCHAR[]
        || ['''' || replace(text, '''', '''''') || '''' FOR text IN [relative_path, file_name]]
        || [width, height]::VARCHAR[]
    FROM images
    UNION ALL
    SELECT 'dataset_split', image_id, 'image_id, split, list_label',
        [image_id::VARCHAR, '''' || replace(split, '''', '''''') || '''', list_label::VARCHAR]
    FROM dataset_split
    UNION ALL
    SELECT 'bounding_boxes', bbox_id, 'bbox_id, image_id, xmin, ymin, xmax, ymax, source',
        [bbox_id, image_id, xmin, ymin, xmax, ymax]::VARCHAR[] || ['''' || replace(source, '''', '''''') || '''']
    FROM bounding_boxes
)
SELECT table_name, row_id,
    'INSERT INTO ' || table_name || ' (' || column_names || ') VALUES ('
        || array_to_string([coalesce(literal, 'NULL') FOR literal IN literals], ', ') || ');' AS statement,
    (SELECT count(*) FROM dataset_split WHERE split = 'train') AS train_rows,
    (SELECT count(*) FROM dataset_split WHERE split = 'test') AS test_rows,
    (SELECT count(*) FROM dataset_split WHERE split IN ('train', 'test')) AS total_rows
FROM statements
