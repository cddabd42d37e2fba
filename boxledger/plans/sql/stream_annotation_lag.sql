SELECT shard_id, split, pos, count(DISTINCT file_path) AS timely_files,
    min(epoch_us(modified_at) - epoch_us(listed_at)) AS lag_micros
FROM ({entries}) e
JOIN ({candidates}) c USING (relative_path)
LEFT JOIN annotation_files
    ON file_path = 'annotation/' || annotation_path
    AND modified_at BETWEEN listed_at - INTERVAL 24 HOURS AND listed_at + INTERVAL 24 HOURS
GROUP BY ALL
