-- One row per class, counted over the plain join of all four tables.
SELECT
    breed_id, class_label, synset, breed_name,
    count(DISTINCT image_id) AS total_images,
    count(*) FILTER (split = 'train') AS train_images,
    count(*) FILTER (split = 'test') AS test_images,
    count(bbox_id) AS total_bounding_boxes,
    (sign(sum(area)) * ((200 * abs(sum(area)) + count(area)) // (2 * count(area)))) / 100 AS avg_bbox_area
FROM breeds
LEFT JOIN ({image_box_rows}) r USING (breed_id)
GROUP BY breed_id, class_label, synset, breed_name
