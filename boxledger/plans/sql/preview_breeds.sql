SELECT * FROM breeds ORDER BY breed_id LIMIT 100
