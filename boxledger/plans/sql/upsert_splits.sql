SELECT image_id, coalesce(l.split, s.split) AS split, coalesce(l.label, s.list_label) AS list_label,
    CASE
        WHEN s.split IS NULL THEN 'inserted'
        WHEN l.split IS NULL OR l.split = s.split AND l.label = s.list_label THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM dataset_split s FULL JOIN ({listed_images}) l USING (image_id)
