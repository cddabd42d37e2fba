SELECT
    relative_path,
    count(*) FILTER (split = 'train') AS train_entries,
    count(*) FILTER (split = 'test') AS test_entries,
    count(DISTINCT label) AS label_count,
    count(DISTINCT shard_id) AS shard_count,
    count(DISTINCT split) = 2 AS in_both
FROM ({entries})
GROUP BY relative_path
HAVING count(*) > 1
