SELECT *, class_label IS NOT NULL AND count(*) OVER (PARTITION BY class_label) > 1 AS label_clash
FROM (
    SELECT
        synset, breed_id,
        coalesce(l.class_label, b.class_label) AS class_label,
        coalesce(l.breed_name, b.breed_name) AS breed_name,
        CASE
            WHEN b.synset IS NULL THEN 'inserted'
            WHEN l.synset IS NULL OR l.class_label = b.class_label AND l.breed_name = b.breed_name THEN 'unchanged'
            ELSE 'updated'
        END AS action
    FROM breeds b FULL JOIN ({listed_breeds}) l USING (synset, breed_id)
)
