WITH
    judged_breeds AS (
        SELECT breed_id, CASE
            WHEN breed_id || synset || breed_name IS NULL THEN 'missing_value'
            WHEN count(*) OVER (PARTITION BY breed_id) > 1 OR count(*) OVER (PARTITION BY synset) > 1
                OR count(class_label) OVER (PARTITION BY class_label) > 1 THEN 'duplicate_key'
            ELSE 'published' END AS outcome
        FROM (SELECT DISTINCT * FROM staged_breeds)
    ),
    judged_images AS (
        SELECT image_id, CASE
            WHEN image_id || relative_path || breed_id || file_name IS NULL THEN 'missing_value'
            WHEN count(*) OVER (PARTITION BY image_id) > 1
                OR count(*) OVER (PARTITION BY relative_path) > 1 THEN 'duplicate_key'
            WHEN breed_id NOT IN (SELECT b.breed_id FROM judged_breeds b WHERE b.outcome = 'published') THEN 'orphan'
            ELSE 'published' END AS outcome
        FROM (SELECT DISTINCT * FROM staged_images)
    ),
    published_images AS (SELECT image_id FROM judged_images WHERE outcome = 'published'),
    judged(table_name, outcome) AS (
        SELECT 'staged_breeds', outcome FROM judged_breeds
        UNION ALL
        SELECT 'staged_images', outcome FROM judged_images
        UNION ALL
        SELECT 'staged_splits', CASE
            WHEN image_id || split IS NULL THEN 'missing_value'
            WHEN split NOT IN ('train', 'test') THEN 'bad_split'
            WHEN count(*) OVER (PARTITION BY image_id) > 1 THEN 'duplicate_key'
            WHEN image_id NOT IN (FROM published_images) THEN 'orphan'
            ELSE 'published' END
        FROM (SELECT DISTINCT * FROM staged_splits)
        UNION ALL
        SELECT 'staged_boxes', CASE
            WHEN source || bbox_id || image_id || xmin || ymin || xmax || ymax IS NULL THEN 'missing_value'
            WHEN count(*) OVER (PARTITION BY bbox_id) > 1 THEN 'duplicate_key'
            WHEN image_id NOT IN (FROM published_images) THEN 'orphan'
            ELSE 'published' END
        FROM (SELECT DISTINCT * FROM staged_boxes)
        UNION ALL
        SELECT 'staged_breeds', 'copy' FROM (FROM staged_breeds EXCEPT ALL SELECT DISTINCT * FROM staged_breeds)
        UNION ALL
        SELECT 'staged_images', 'copy' FROM (FROM staged_images EXCEPT ALL SELECT DISTINCT * FROM staged_images)
        UNION ALL
        SELECT 'staged_splits', 'copy' FROM (FROM staged_splits EXCEPT ALL SELECT DISTINCT * FROM staged_splits)
        UNION ALL
        SELECT 'staged_boxes', 'copy' FROM (FROM staged_boxes EXCEPT ALL SELECT DISTINCT * FROM staged_boxes)
    )
SELECT table_name, outcome, count(*) AS row_count FROM judged GROUP BY ALL
