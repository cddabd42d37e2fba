WITH
    classes AS (
        SELECT synset, coalesce(l.breed_name, b.breed_name) AS breed_name
        FROM breeds b FULL JOIN ({listed_breeds}) l USING (synset)
    ),
    merged AS (
        SELECT relative_path, i.image_id, coalesce(e.synset, b.synset) AS synset, coalesce(e.split, s.split) AS split
        FROM images i
        JOIN breeds b USING (breed_id)
        LEFT JOIN dataset_split s USING (image_id)
        FULL JOIN ({last_entries}) e USING (relative_path)
    ),
    refreshed AS (
        SELECT
            synset, breed_name,
            count(DISTINCT relative_path) AS total_images,
            count(*) FILTER (split = 'train') AS train_images,
            count(*) FILTER (split = 'test') AS test_images,
            count(area) AS total_bounding_boxes,
            (sign(sum(area)) * ((200 * abs(sum(area)) + count(area)) // (2 * count(area)))) / 100 AS avg_bbox_area
        FROM classes LEFT JOIN merged USING (synset) LEFT JOIN ({boxes}) x USING (image_id)
        GROUP BY synset, breed_name
    ),
    different AS (SELECT * FROM refreshed EXCEPT SELECT * EXCLUDE (breed_id, class_label) FROM ({breed_summary}))
SELECT *, synset IN (SELECT synset FROM different) AS changed FROM refreshed
