SELECT split, box_count, count(*) AS image_count, max(share) AS cumulative_share
FROM (
    SELECT split, count(bbox_id) AS box_count, cume_dist() OVER (PARTITION BY split ORDER BY count(bbox_id)) AS share
    FROM ({image_box_rows})
    GROUP BY image_id, split
)
GROUP BY ALL
