SELECT
    relative_path,
    translate(relative_path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_path,
    count(*) OVER (PARTITION BY folded_path) AS spelling_count,
    image_id IS NOT NULL AS is_stored
FROM ({known_paths}) p LEFT JOIN images USING (relative_path)
QUALIFY spelling_count > 1
