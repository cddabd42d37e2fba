WITH mended_images AS (
    SELECT i.* REPLACE (coalesce(b.breed_id, i.breed_id) AS breed_id)
    FROM images i LEFT JOIN breeds b ON synset = regexp_extract(relative_path, '^[^/-]*')
), oldest_boxes AS (
    SELECT * FROM bounding_boxes
    QUALIFY bbox_id = min(bbox_id) OVER (PARTITION BY image_id, xmin, ymin, xmax, ymax, source)
)
SELECT * FROM (
    WITH images AS (FROM mended_images), bounding_boxes AS (FROM oldest_boxes)
    SELECT * FROM ({breed_summary})
)
