SELECT relative_path, image_id, file_name, breed_id, synset, breed_name, class_label, split, list_label, width, height,
    count(bbox_id) AS box_count, coalesce(sum((xmax - xmin) * (ymax - ymin)), 0)::BIGINT AS box_area_sum
FROM images
JOIN breeds USING (breed_id)
LEFT JOIN dataset_split USING (image_id)
LEFT JOIN bounding_boxes USING (image_id)
WHERE relative_path IN (SELECT relative_path FROM ({entries}))
GROUP BY ALL
