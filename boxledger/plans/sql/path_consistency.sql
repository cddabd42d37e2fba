SELECT
    image_id,
    regexp_extract(relative_path, '^[^/-]*') AS path_synset,
    split_part(relative_path, '/', -1) AS path_file_name,
    path_synset IS DISTINCT FROM synset AS wrong_breed,
    path_file_name <> file_name AS wrong_file_name
FROM images LEFT JOIN breeds USING (breed_id)
WHERE wrong_breed OR wrong_file_name
