WITH
    shards AS (SELECT shard_id FROM list_entries UNION SELECT shard_id FROM load_manifests),
    counted AS (
        SELECT shard_id, count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows,
            count(split) AS total_rows
        FROM shards LEFT JOIN ({entries}) e USING (shard_id)
        GROUP BY shard_id
    )
SELECT shard_id, measure, declared, loaded, loaded - declared AS difference,
    CASE
        WHEN d.shard_id IS NULL THEN 'no_manifest'
        WHEN declared IS NULL THEN 'undeclared'
        WHEN declared = loaded THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM (FROM counted UNPIVOT (loaded FOR measure IN (train_rows, test_rows, total_rows))) c
LEFT JOIN ({declared_counts}) d USING (shard_id, measure)
