SELECT
    raw_path,
    replace(raw_path, '\', '/') AS relative_path,
    regexp_extract(relative_path, '^[^/-]*') AS synset,
    replace(regexp_replace(split_part(relative_path, '/', 1), '^[^-]*-', ''), '_', ' ') AS breed_name,
    split_part(relative_path, '/', -1) AS file_name,
    regexp_replace(relative_path, '([^/])\.[^./]+$', '\1') AS stem
FROM (SELECT DISTINCT raw_path FROM list_entries WHERE raw_path <> '')
