SELECT relative_path, image_id, breed_id, file_name, width, height, false AS is_new FROM images
UNION ALL
SELECT relative_path, (SELECT coalesce(max(image_id), 0) FROM images) + row_number() OVER (ORDER BY entry_no),
    breed_id, file_name, NULL, NULL, true
FROM ({first_kept_entries}) e ANTI JOIN images USING (relative_path)
