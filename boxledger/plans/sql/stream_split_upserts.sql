SELECT relative_path, coalesce(e.split, s.split) AS split, coalesce(label, list_label) AS list_label, shard_id
FROM images JOIN dataset_split s USING (image_id) FULL JOIN ({last_entries}) e USING (relative_path)
