SELECT image_id, relative_path, width, height, synset, breed_name, split, coalesce(boxes, []) AS boxes
FROM images
LEFT JOIN breeds USING (breed_id)
LEFT JOIN dataset_split USING (image_id)
LEFT JOIN (
    SELECT image_id, list(struct_pack(bbox_id, xmin, ymin, xmax, ymax, source) ORDER BY bbox_id) AS boxes
    FROM bounding_boxes
    GROUP BY image_id
) USING (image_id)
