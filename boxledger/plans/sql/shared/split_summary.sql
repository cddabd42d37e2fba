-- One row per split, counted over the plain join of images and boxes.
SELECT split, count(*) AS image_count, avg(area) AS avg_bbox_area
FROM ({image_box_rows})
WHERE split <> 'none'
GROUP BY split
