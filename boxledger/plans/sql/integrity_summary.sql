WITH judged(table_name, "unique", not_null, "domain", foreign_key, length) AS (
    SELECT
        'staged_breeds',
        greatest(
            count(breed_id) OVER (PARTITION BY breed_id),
            count(class_label) OVER (PARTITION BY class_label),
            count(synset) OVER (PARTITION BY synset)
        ) > 1,
        breed_id || synset || breed_name IS NULL,
        false,
        false,
        length(synset) > 64 OR length(breed_name) > 255
    FROM staged_breeds
    UNION ALL
    SELECT
        'staged_images',
        count(image_id) OVER (PARTITION BY image_id) > 1 OR count(relative_path) OVER (PARTITION BY relative_path) > 1,
        image_id || relative_path || breed_id || file_name IS NULL,
        false,
        breed_id IS NOT NULL AND NOT EXISTS (FROM staged_breeds p WHERE p.breed_id = t.breed_id),
        length(relative_path) > 512 OR length(file_name) > 255
    FROM staged_images t
    UNION ALL
    SELECT
        'staged_splits',
        count(image_id) OVER (PARTITION BY image_id) > 1,
        image_id || split IS NULL,
        split NOT IN ('train', 'test'),
        image_id IS NOT NULL AND NOT EXISTS (FROM staged_images p WHERE p.image_id = t.image_id),
        false
    FROM staged_splits t
    UNION ALL
    SELECT
        'staged_boxes',
        count(bbox_id) OVER (PARTITION BY bbox_id) > 1,
        source || bbox_id || image_id || xmin || ymin || xmax || ymax IS NULL,
        false,
        image_id IS NOT NULL AND NOT EXISTS (FROM staged_images p WHERE p.image_id = t.image_id),
        length(source) > 64
    FROM staged_boxes t
    UNION ALL
    SELECT unnest(['staged_breeds', 'staged_images', 'staged_splits', 'staged_boxes']), NULL, NULL, NULL, NULL, NULL
)
SELECT table_name, rule_name, count(*) FILTER (is_broken) AS violations
FROM judged UNPIVOT INCLUDE NULLS (is_broken FOR rule_name IN ("unique", not_null, "domain", foreign_key, length))
GROUP BY ALL
