SELECT breed_name, avg_bbox_area
FROM ({breed_figures})
WHERE avg_bbox_area IS NOT NULL
ORDER BY avg_bbox_area DESC, breed_id
LIMIT 10
