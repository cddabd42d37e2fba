SELECT
    e.shard_id, split,
    count(DISTINCT pos) AS received,
    count(*) - received AS repeats,
    max(pos) + 1 - received AS holes,
    declared,
    coalesce(received = declared AND holes = 0, false) AS is_complete
FROM list_entries e
LEFT JOIN ({declared_counts}) d ON d.shard_id = e.shard_id AND d.measure = split || '_rows'
WHERE split IN ('train', 'test')
GROUP BY e.shard_id, split, declared
