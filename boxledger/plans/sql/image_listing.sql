SELECT image_id, relative_path, breed_name, synset FROM images JOIN breeds USING (breed_id) ORDER BY image_id LIMIT 100
