WITH assigned AS (SELECT relative_path, split, list_label FROM images JOIN dataset_split USING (image_id))
SELECT *, false AS is_new FROM assigned
UNION ALL
SELECT relative_path, split, label, true FROM ({first_kept_entries}) e ANTI JOIN assigned USING (relative_path)
