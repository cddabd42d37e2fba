SELECT
    (SELECT count(*) FROM breeds) AS total_breeds,
    (SELECT count(*) FROM images) AS total_images,
    (SELECT count(*) FROM bounding_boxes) AS total_bounding_boxes
