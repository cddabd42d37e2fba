WITH gaps AS (
    SELECT breed_id, image_id,
        image_id NOT IN (SELECT image_id FROM dataset_split) AS no_split,
        width IS NULL OR height IS NULL AS no_size,
        image_id NOT IN (SELECT image_id FROM bounding_boxes) AS no_box,
        relative_path NOT IN (SELECT relative_path FROM ({matches})) AS no_file
    FROM images
)
SELECT
    breed_id,
    count(image_id) AS image_count,
    count(*) FILTER (no_split) AS without_split,
    count(*) FILTER (no_size) AS without_size,
    count(*) FILTER (no_box) AS without_box,
    count(*) FILTER (no_file) AS without_file,
    count(*) FILTER (NOT (no_split OR no_size OR no_box OR no_file)) AS complete_images
FROM breeds LEFT JOIN gaps USING (breed_id)
GROUP BY breed_id
