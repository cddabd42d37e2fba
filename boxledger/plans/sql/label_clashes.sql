WITH
    claims AS (
        SELECT shard_id, split, pos, synset, label, entry_no FROM ({entries})
        UNION ALL
        SELECT NULL, NULL, NULL, synset, class_label, 0 FROM breeds WHERE class_label IS NOT NULL
    ),
    moves AS (FROM claims QUALIFY label IS DISTINCT FROM lag(label) OVER (PARTITION BY synset ORDER BY entry_no)),
    tenures AS (SELECT *, lead(entry_no) OVER (PARTITION BY synset ORDER BY entry_no) AS released_at FROM moves)
SELECT m.shard_id, m.split, m.pos, m.synset, m.label, count(*) AS other_holders
FROM moves m
JOIN tenures t ON t.label = m.label AND t.entry_no < m.entry_no AND coalesce(t.released_at > m.entry_no, true)
GROUP BY ALL
