-- The stored boxes with their areas.
SELECT *, (xmax - xmin) * (ymax - ymin) AS area FROM bounding_boxes
