WITH keyed(table_name, column_name, key_value, version) AS (
    SELECT 'staged_breeds', unnest(['breed_id', 'class_label', 'synset']),
        unnest([breed_id::VARCHAR, class_label::VARCHAR, synset]), to_json(t)
    FROM staged_breeds t
    UNION ALL
    SELECT 'staged_images', unnest(['image_id', 'relative_path']), unnest([image_id::VARCHAR, relative_path]),
        to_json(t)
    FROM staged_images t
    UNION ALL
    SELECT 'staged_splits', 'image_id', image_id::VARCHAR, to_json(t) FROM staged_splits t
    UNION ALL
    SELECT 'staged_boxes', 'bbox_id', bbox_id::VARCHAR, to_json(t) FROM staged_boxes t
)
SELECT table_name, column_name, key_value, count(*) AS row_count, count(DISTINCT version) AS version_count
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
