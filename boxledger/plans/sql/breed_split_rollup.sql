SELECT
    ['breed_split', 'breed', 'split', 'total'][grouping(b.synset, r.split) + 1] AS grain,
    coalesce(b.synset, '*') AS synset,
    coalesce(r.split, '*') AS split,
    count(DISTINCT image_id) AS image_count,
    count(bbox_id) AS box_count,
    avg(area) AS avg_bbox_area
FROM breeds b JOIN ({image_box_rows}) r USING (breed_id)
GROUP BY CUBE (b.synset, r.split)
HAVING count(*) > 0
