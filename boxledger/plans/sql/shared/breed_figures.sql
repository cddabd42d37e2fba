-- True image counts and the unrounded mean box area of each class that has images.
SELECT
    breed_id, breed_name, synset,
    count(DISTINCT image_id) AS image_count,
    count(DISTINCT image_id) FILTER (split = 'train') AS train_count,
    count(DISTINCT image_id) FILTER (split = 'test') AS test_count,
    abs(train_count - test_count) AS difference,
    avg(area) AS avg_bbox_area
FROM breeds
JOIN ({image_box_rows}) r USING (breed_id)
GROUP BY breed_id, breed_name, synset
