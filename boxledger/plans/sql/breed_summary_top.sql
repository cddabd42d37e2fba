SELECT * FROM ({breed_summary}) ORDER BY total_images DESC, breed_name, breed_id LIMIT 100
