-- Every cell of the four stored tables as text, with the first column of its row.
SELECT 'breeds' AS table_name, *
FROM (SELECT breed_id AS row_id, COLUMNS(*)::VARCHAR FROM breeds)
UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (breed_id, class_label, synset, breed_name))
UNION ALL
SELECT 'images', *
FROM (SELECT image_id AS row_id, COLUMNS(*)::VARCHAR FROM images)
UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (image_id, breed_id, relative_path, file_name, width, height))
UNION ALL
SELECT 'dataset_split', *
FROM (SELECT image_id AS row_id, COLUMNS(*)::VARCHAR FROM dataset_split)
UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (image_id, split, list_label))
UNION ALL
SELECT 'bounding_boxes', *
FROM (SELECT bbox_id AS row_id, COLUMNS(*)::VARCHAR FROM bounding_boxes)
UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (bbox_id, image_id, xmin, ymin, xmax, ymax, source))
