SELECT
    breed_id,
    n AS box_count,
    areas[1] AS min_area,
    areas[(25 * n + 99) // 100] AS p25,
    areas[(50 * n + 99) // 100] AS p50,
    areas[(75 * n + 99) // 100] AS p75,
    areas[(99 * n + 99) // 100] AS p99,
    areas[n] AS max_area
FROM (
    SELECT breed_id, count(*) AS n, list(area ORDER BY area) AS areas
    FROM ({valid_boxes}) b JOIN images USING (image_id)
    GROUP BY breed_id
)
