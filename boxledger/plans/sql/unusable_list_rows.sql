SELECT DISTINCT
    shard_id, split, pos, raw_path, label,
    CASE
        WHEN split NOT IN ('train', 'test') THEN 'bad_split'
        WHEN coalesce(raw_path, '') = '' THEN 'no_path'
        WHEN label IS NULL THEN 'no_label'
    END AS reason
FROM list_entries
WHERE reason IS NOT NULL
