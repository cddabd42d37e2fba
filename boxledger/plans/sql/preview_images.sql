SELECT * FROM images ORDER BY image_id LIMIT 100
