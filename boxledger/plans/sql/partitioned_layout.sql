SELECT breed_id, split, count(DISTINCT image_id) AS image_count, count(bbox_id) AS box_count
FROM ({image_box_rows})
GROUP BY ALL
