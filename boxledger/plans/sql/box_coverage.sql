WITH
    frames AS (SELECT image_id, width, height FROM images WHERE width > 0 AND height > 0),
    clipped AS (
        SELECT image_id, greatest(xmin, 0) AS x0, greatest(ymin, 0) AS y0, least(xmax, width) AS x1,
            least(ymax, height) AS y1
        FROM ({valid_boxes}) b JOIN frames USING (image_id)
        WHERE x1 > x0 AND y1 > y0
    ),
    edges AS (SELECT image_id, y0 AS y FROM clipped UNION SELECT image_id, y1 FROM clipped),
    bands AS (SELECT image_id, y, lead(y) OVER (PARTITION BY image_id ORDER BY y) - y AS thickness FROM edges),
    pieces AS (
        SELECT image_id, thickness, x0, x1,
            max(x1) OVER (
                PARTITION BY image_id, y ORDER BY x0, x1 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS covered_to
        FROM bands JOIN clipped USING (image_id)
        WHERE y0 <= y AND y < y1
    )
SELECT
    image_id,
    coalesce(sum(thickness * greatest(x1 - greatest(x0, covered_to), 0)), 0)::BIGINT AS covered_area,
    covered_area / (width * height) AS covered_share
FROM frames LEFT JOIN pieces USING (image_id)
GROUP BY image_id, width, height
