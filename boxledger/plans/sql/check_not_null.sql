WITH filled(table_name, row_count, names, counts) AS (
    SELECT 'staged_breeds', count(*), ['breed_id', 'synset', 'breed_name'],
        [count(breed_id), count(synset), count(breed_name)]
    FROM staged_breeds
    UNION ALL
    SELECT 'staged_images', count(*), ['image_id', 'breed_id', 'relative_path', 'file_name'],
        [count(image_id), count(breed_id), count(relative_path), count(file_name)]
    FROM staged_images
    UNION ALL
    SELECT 'staged_splits', count(*), ['image_id', 'split'], [count(image_id), count(split)] FROM staged_splits
    UNION ALL
    SELECT 'staged_boxes', count(*), ['bbox_id', 'image_id', 'xmin', 'ymin', 'xmax', 'ymax', 'source'],
        [count(bbox_id), count(image_id), count(xmin), count(ymin), count(xmax), count(ymax), count(source)]
    FROM staged_boxes
)
SELECT table_name, unnest(names) AS column_name, row_count, row_count - unnest(counts) AS violations FROM filled
