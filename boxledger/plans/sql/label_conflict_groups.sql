WITH RECURSIVE
    claims AS MATERIALIZED (SELECT synset, label FROM ({entries}) UNION SELECT synset, class_label FROM breeds),
    links AS MATERIALIZED (SELECT DISTINCT a.synset, b.synset AS neighbour FROM claims a JOIN claims b USING (label)),
    reached(origin, synset) AS (
        SELECT synset, synset FROM claims
        UNION
        SELECT origin, neighbour FROM reached JOIN links USING (synset)
    )
SELECT origin AS synset, min(reached.synset) AS group_synset, count(DISTINCT reached.synset) AS synset_count,
    count(DISTINCT label) AS label_count
FROM reached JOIN claims USING (synset)
GROUP BY origin
