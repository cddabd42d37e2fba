SELECT * FROM bounding_boxes ORDER BY bbox_id LIMIT 100
