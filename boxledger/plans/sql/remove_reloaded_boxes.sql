SELECT min(bbox_id) AS bbox_id, image_id, xmin, ymin, xmax, ymax, source, count(*) - 1 AS copies_removed
FROM bounding_boxes
GROUP BY ALL
