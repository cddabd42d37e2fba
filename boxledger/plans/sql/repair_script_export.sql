SELECT 3::BIGINT AS step, 'UPDATE images SET ' || assignments || ' WHERE image_id = ' || image_id || ';' AS statement
FROM (
    SELECT image_id, split_part(relative_path, '/', -1) AS own_name,
        concat_ws(
            ', ',
            CASE WHEN b.breed_id <> i.breed_id THEN 'breed_id = ' || b.breed_id END,
            CASE WHEN own_name <> file_name THEN 'file_name = ''' || replace(own_name, '''', '''''') || '''' END
        ) AS assignments
    FROM images i LEFT JOIN breeds b ON synset = regexp_extract(relative_path, '^[^/-]*')
)
WHERE assignments <> ''
UNION ALL
SELECT 6, 'DELETE FROM bounding_boxes WHERE bbox_id = ' || bbox_id || ';'
FROM bounding_boxes
QUALIFY bbox_id > min(bbox_id) OVER (PARTITION BY image_id, xmin, ymin, xmax, ymax, source)
