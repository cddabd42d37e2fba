-- The stored classes, and those that train entries create one after another while synset and label are free.
WITH RECURSIVE
    claims AS MATERIALIZED (
        SELECT * FROM ({entries}) e
        WHERE split = 'train' AND NOT EXISTS (FROM breeds b WHERE b.synset = e.synset OR b.class_label = e.label)
    ),
    created(breed_id, created_at, synset, class_label, breed_name, synsets, labels) AS (
        SELECT coalesce(max(breed_id), 0), 0::BIGINT, NULL::VARCHAR, NULL::BIGINT, NULL::VARCHAR,
            []::VARCHAR[], []::BIGINT[]
        FROM breeds
        UNION ALL
        SELECT p.breed_id + 1, c.entry_no, c.synset, c.label, c.breed_name,
            list_append(p.synsets, c.synset), list_append(p.labels, c.label)
        FROM created p
        JOIN claims c ON c.entry_no > p.created_at
        WHERE NOT list_contains(p.synsets, c.synset) AND NOT list_contains(p.labels, c.label)
        QUALIFY c.entry_no = min(c.entry_no) OVER ()
    )
SELECT synset, breed_id, class_label, breed_name, 0 AS created_at FROM breeds
UNION ALL
SELECT synset, breed_id, class_label, breed_name, created_at FROM created WHERE created_at > 0
