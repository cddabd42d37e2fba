WITH listed AS (
    SELECT relative_path, image_id, breed_id, file_name FROM ({listed_images}) i JOIN ({listed_breeds}) b USING (synset)
)
SELECT
    relative_path, image_id,
    coalesce(l.breed_id, i.breed_id) AS breed_id,
    coalesce(l.file_name, i.file_name) AS file_name,
    width, height,
    CASE
        WHEN i.image_id IS NULL THEN 'inserted'
        WHEN l.breed_id <> i.breed_id OR l.file_name <> i.file_name THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM images i FULL JOIN listed l USING (relative_path, image_id)
