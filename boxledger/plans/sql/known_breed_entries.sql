SELECT shard_id, split, pos, relative_path, synset,
    CASE
        WHEN created_at <= entry_no THEN 'kept'
        WHEN split = 'train' THEN 'label_taken'
        ELSE 'unknown_breed'
    END AS verdict
FROM ({entries}) e LEFT JOIN ({first_wins_breeds}) b USING (synset)
