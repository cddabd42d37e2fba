-- The last entry of each path, with the stored or next free image id.
SELECT
    e.*,
    coalesce(
        i.image_id,
        (SELECT coalesce(max(image_id), 0) FROM images)
            + row_number() OVER (PARTITION BY i.image_id IS NULL ORDER BY first_entry_no)
    ) AS image_id
FROM ({last_entries}) e
LEFT JOIN images i USING (relative_path)
