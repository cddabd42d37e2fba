WITH figures AS ({breed_figures})
SELECT 'dataset_totals' AS report, 1::BIGINT AS row_no, 'breeds' AS subject, count(*)::DOUBLE AS amount FROM breeds
UNION ALL
SELECT 'dataset_totals', 2, 'images', count(*) FROM images
UNION ALL
SELECT 'dataset_totals', 3, 'bounding_boxes', count(*) FROM bounding_boxes
UNION ALL
SELECT 'split_counts', row_number() OVER (ORDER BY split), split, count(*) FROM dataset_split GROUP BY split
UNION ALL
SELECT 'top_breeds_by_images', row_number() OVER (ORDER BY image_count DESC, breed_name, breed_id) AS place,
    breed_name, image_count
FROM figures QUALIFY place <= 10
UNION ALL
SELECT 'top_breeds_by_box_area', row_number() OVER (ORDER BY avg_bbox_area DESC, breed_id) AS place,
    breed_name, avg_bbox_area
FROM figures WHERE avg_bbox_area IS NOT NULL QUALIFY place <= 10
UNION ALL
SELECT 'split_imbalance', row_number() OVER (ORDER BY difference DESC, breed_name, breed_id), breed_name, difference
FROM figures WHERE difference > 25
