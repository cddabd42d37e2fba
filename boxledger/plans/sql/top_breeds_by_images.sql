SELECT breed_name, synset, image_count FROM ({breed_figures}) ORDER BY image_count DESC, breed_name, breed_id LIMIT 10
