SELECT
    bbox_id, image_id,
    CASE
        WHEN xmax <= xmin OR ymax <= ymin THEN 'degenerate'
        WHEN (width > 0 AND height > 0) IS NOT TRUE THEN NULL
        WHEN xmax <= 0 OR ymax <= 0 OR xmin >= width OR ymin >= height THEN 'outside'
        WHEN xmin < 0 OR ymin < 0 OR xmax > width OR ymax > height THEN 'crossing'
    END AS problem,
    CASE problem
        WHEN 'outside' THEN 0
        WHEN 'crossing' THEN (least(xmax, width) - greatest(xmin, 0)) * (least(ymax, height) - greatest(ymin, 0)) / area
    END AS inside_share
FROM ({boxes}) b LEFT JOIN images USING (image_id)
WHERE problem IS NOT NULL
