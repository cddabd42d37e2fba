SELECT b.breed_id, list_label, b.class_label, holder.breed_id AS claimed_breed_id, count(*) AS image_count
FROM images
JOIN breeds b USING (breed_id)
JOIN dataset_split USING (image_id)
LEFT JOIN breeds holder ON holder.class_label = list_label
WHERE list_label IS NOT NULL AND list_label IS DISTINCT FROM b.class_label
GROUP BY ALL
