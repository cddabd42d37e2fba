SELECT breed_id, (row_number() OVER (PARTITION BY breed_id ORDER BY area DESC, bbox_id))::INTEGER AS place,
    bbox_id, image_id, relative_path, area
FROM ({valid_boxes}) b JOIN images USING (image_id)
QUALIFY place <= 10
