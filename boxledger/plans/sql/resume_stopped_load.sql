WITH
    ordered AS (SELECT *, row_number() OVER (ORDER BY shard_id, split = 'test', pos) AS turn FROM ({entries})),
    listed AS (
        SELECT relative_path, min(turn) AS first_turn, arg_max(split, turn) AS split, arg_max(label, turn) AS label,
            max(shard_id) AS last_shard_id
        FROM ordered
        GROUP BY relative_path
    )
SELECT
    relative_path,
    coalesce(
        i.image_id,
        (SELECT coalesce(max(image_id), 0) FROM images)
            + row_number() OVER (PARTITION BY i.image_id IS NULL ORDER BY first_turn)
    ) AS image_id,
    coalesce(l.split, s.split) AS split,
    coalesce(l.label, s.list_label) AS list_label,
    last_shard_id
FROM images i LEFT JOIN dataset_split s USING (image_id) FULL JOIN listed l USING (relative_path)
