SELECT
    relative_path,
    l.split AS last_split,
    l.label AS last_label,
    coalesce(s.split, f.split) AS first_split,
    if(s.split IS NULL, f.label, s.list_label) AS first_label
FROM ({last_entries}) l
LEFT JOIN ({first_kept_entries}) f USING (relative_path)
LEFT JOIN images USING (relative_path)
LEFT JOIN dataset_split s USING (image_id)
WHERE last_split IS DISTINCT FROM first_split OR last_label IS DISTINCT FROM first_label
