SELECT * FROM dataset_split ORDER BY image_id LIMIT 100
