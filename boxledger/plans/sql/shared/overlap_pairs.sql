-- The pairs of valid boxes in one image that share at least half of their union, by trying every pair.
SELECT bbox_id_a, bbox_id_b, image_id, shared / (areas - shared) AS overlap, same_source
FROM (
    SELECT a.bbox_id AS bbox_id_a, b.bbox_id AS bbox_id_b, a.image_id, a.source = b.source AS same_source,
        a.area::HUGEINT + b.area AS areas,
        greatest(least(a.xmax, b.xmax) - greatest(a.xmin, b.xmin), 0)::HUGEINT
            * greatest(least(a.ymax, b.ymax) - greatest(a.ymin, b.ymin), 0) AS shared
    FROM ({valid_boxes}) a
    JOIN ({valid_boxes}) b ON a.image_id = b.image_id AND a.bbox_id < b.bbox_id
)
WHERE 2 * shared >= areas - shared
