-- The distinct usable list rows, numbered in list order, with what their paths say.
SELECT
    *,
    row_number() OVER (ORDER BY split = 'test', shard_id, pos) AS entry_no,
    regexp_extract(relative_path, '^[^/-]*') AS synset,
    replace(regexp_replace(split_part(relative_path, '/', 1), '^[^-]*-', ''), '_', ' ') AS breed_name,
    split_part(relative_path, '/', -1) AS file_name
FROM (
    SELECT DISTINCT shard_id, split, pos, replace(raw_path, '\', '/') AS relative_path, label, listed_at
    FROM list_entries
    WHERE split IN ('train', 'test') AND label IS NOT NULL AND raw_path <> ''
)
